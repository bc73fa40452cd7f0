SELECT
    source_file,
    count(DISTINCT capture_id) AS records,
    count(DISTINCT capture_id) FILTER (reject_reason IS NULL) AS pages,
    count(DISTINCT capture_id) FILTER (reject_reason = 'bad_record') AS bad_record,
    count(DISTINCT capture_id) FILTER (reject_reason = 'no_http') AS no_http,
    count(DISTINCT capture_id) FILTER (reject_reason = 'not_html') AS not_html,
    count(DISTINCT capture_id) FILTER (reject_reason = 'bad_uri') AS bad_uri,
    count(DISTINCT capture_id) FILTER (reject_reason = 'bad_body') AS bad_body,
    count(DISTINCT capture_id) FILTER (reject_reason = 'bad_charset') AS bad_charset,
    pages / records AS page_share,
    count(*) - records AS reloaded
FROM {{assessed_records}}
GROUP BY source_file
