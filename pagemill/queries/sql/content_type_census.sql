WITH captures AS (
    SELECT DISTINCT ON (capture_id)
        lower(trim(split_part(coalesce(content_type, ''), ';', 1), ' ')) AS media_type,
        coalesce(octet_length(body), 0) AS size,
        coalesce(contains(content_type, 'text/html'), false) AS passes
    FROM http_records
    WHERE has_http
)
SELECT
    media_type,
    count(*) AS records,
    sum(size)::BIGINT AS body_bytes,
    count(*) FILTER (passes) AS passing,
    count(*) FILTER (NOT passes AND contains(media_type, 'html')) AS missed
FROM captures
GROUP BY media_type
