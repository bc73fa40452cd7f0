WITH responses AS (
    SELECT
        site,
        warc_date,
        reject_reason,
        epoch_us(warc_date) - lag(epoch_us(warc_date)) OVER (PARTITION BY site ORDER BY warc_date) AS pause
    FROM {{assessed_records}}
    WHERE http_status IS NOT NULL AND warc_date IS NOT NULL AND site <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY site ORDER BY warc_date) AS visit FROM responses
)
SELECT
    site AS host,
    min(warc_date) AS first_at,
    max(warc_date) AS last_at,
    count(*) AS responses,
    count(*) - count(reject_reason) AS pages
FROM numbered
GROUP BY site, visit
