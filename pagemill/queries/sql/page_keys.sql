SELECT capture_id, address, stamp, concat_ws('::', address, stamp) AS page_key
FROM {{assessed_records}}
WHERE target_uri IS NOT NULL
