-- The captures that give a page, each once; shared by other statements.
SELECT DISTINCT ON (capture_id) * EXCLUDE (body) FROM {{assessed_records}} WHERE reject_reason IS NULL
