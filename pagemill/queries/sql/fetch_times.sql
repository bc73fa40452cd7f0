SELECT capture_id, fetched_at FROM {{assessed_records}}
