SELECT capture_id, target_uri, content_type FROM {{assessed_records}} WHERE has_http AND is_html AND has_uri
