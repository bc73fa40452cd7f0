WITH stamped AS (
    SELECT DISTINCT out_folder, page_key, written_at, stamp
    FROM {{read_page_lines}} JOIN {{split_page_keys}} USING (page_key)
    WHERE written_at IS NOT NULL AND stamp IS NOT NULL
),
tried AS (
    SELECT
        *,
        try_strptime(concat_ws(' ', stamp[:4], month, stamp[7:8], hour, stamp[11:]), '%Y %m %d %H %M%S') AS clock,
        CASE
            WHEN strftime(clock, '%Y%M%d%I%M%S') = stamp AND epoch_us(clock) BETWEEN 0 AND epoch_us(written_at)
                THEN timezone('UTC', clock)
        END AS candidate
    FROM (SELECT *, unnest(range(24)) AS hour FROM (SELECT *, unnest(range(1, 13)) AS month FROM stamped))
)
SELECT
    out_folder,
    page_key,
    count(candidate)::INT AS candidates,
    min(candidate) AS earliest_at,
    max(candidate) AS latest_at
FROM tried
GROUP BY ALL
