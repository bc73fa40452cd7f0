SELECT capture_id, protocol, host, url_path, url_query FROM {{assessed_records}}
