SELECT timezone('UTC', min(written_at))::DATE AS written_day, page_key, html
FROM {{read_page_lines}}
WHERE problem IS NULL
GROUP BY page_key, html
