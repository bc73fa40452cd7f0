SELECT *
FROM (SELECT DISTINCT capture_id, reject_reason, source_file, target_uri, content_type FROM {{assessed_records}})
WHERE reject_reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reject_reason ORDER BY md5(capture_id::VARCHAR)) <= 20
