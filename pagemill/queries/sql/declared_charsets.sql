SELECT capture_id, charset, declared FROM {{assessed_records}}
