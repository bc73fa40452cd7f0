SELECT capture_id, source_file, target_uri, reject_reason FROM {{assessed_records}}
