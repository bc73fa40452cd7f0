WITH dated AS (
    SELECT address, timezone('UTC', warc_date)::DATE AS crawl_day FROM {{page_captures}} WHERE warc_date IS NOT NULL
),
first_days AS (
    SELECT min(crawl_day) AS first_day FROM dated GROUP BY address
)
SELECT
    crawl_day,
    count(*) AS pages,
    count(DISTINCT address) AS addresses,
    (SELECT count(*) FROM first_days WHERE first_day = today.crawl_day) AS new_addresses,
    (SELECT count(*) FROM first_days WHERE first_day <= today.crawl_day) AS total_addresses,
    (SELECT count(*) FROM dated WHERE dated.crawl_day BETWEEN today.crawl_day - 29 AND today.crawl_day) AS pages_30d
FROM dated AS today
GROUP BY crawl_day
