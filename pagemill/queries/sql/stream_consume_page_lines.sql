SELECT
    lower(coalesce(host, '')) AS host,
    count(*) AS pages,
    count(*) - count(stamp) AS unstamped,
    sum(length(html))::BIGINT AS html_chars,
    max(written_at) AS last_written_at
FROM {{read_page_lines}} JOIN {{split_page_keys}} USING (page_key)
GROUP BY ALL
