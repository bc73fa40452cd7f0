SELECT
    site AS host,
    count(*) AS pages,
    count(*) - count(http_date) AS missing,
    count(http_date) - count(fetched_at) AS unreadable,
    count(*) FILTER (abs(skew) > 300) AS far_off,
    quantile_disc(skew, 0.5) AS median_skew
FROM (SELECT *, (floor(epoch(fetched_at)) - floor(epoch(warc_date)))::BIGINT AS skew FROM {{page_captures}})
GROUP BY site
