WITH matched AS (
    SELECT
        url,
        regexp_extract(
            split_part(url, '#', 1), '^([^:]*):(//[^/?]*)?([^?]*)(\?.*)?$', ['scheme', 'authority', 'path', 'query']
        ) AS uri,
        regexp_replace((uri).authority[3:], '^[^@]*@', '') AS server,
        lower((uri).scheme) IN ('http', 'https', 'ftp', 'file', 'mailto')
            AND regexp_full_match(server, '(\[[^\]]*\]|[^:]*)(:[0-9]*)?') AS is_url,
        regexp_extract(server, '^(\[[^\]]*\]|[^:]*)(:[0-9]*)?$', 1) AS host,
        if((uri).query = '', 'null', (uri).query[2:]) AS query,
        regexp_replace(translate(html, chr(13) || chr(9), '  '), '[ \n\v\f]{2,}', ' ', 'g') AS spaced
    FROM pages
    WHERE html IS NOT NULL AND regexp_full_match(url, '[A-Za-z][A-Za-z0-9+.-]*:[^\x00-\x20\x7F]*')
)
SELECT
    if(is_url, concat_ws('::', lower((uri).scheme), host, (uri).path, query), url)
        || chr(9) || replace(spaced, chr(10), '') AS line_text
FROM matched
