WITH stamped AS (
    SELECT DISTINCT page_key, nullif(regexp_extract(page_key, '::([0-9]{14})$', 1), '') AS stamp
    FROM {{read_page_lines}}
    WHERE problem IS NULL
),
matched AS (
    SELECT
        *,
        if(stamp IS NULL, page_key, left(page_key, length(page_key) - 16)) AS address,
        regexp_extract(
            address, '(?s)^(https?|ftp|file|mailto)::(\[[^\]]*\]||[^\[].*?)::(.*)$', ['protocol', 'host', 'rest']
        ) AS parts,
        nullif(instr((parts).rest, '::'), 0) AS cut
    FROM stamped
)
SELECT
    page_key,
    address,
    stamp,
    if(cut IS NULL, NULL, (parts).protocol) AS protocol,
    if(cut IS NULL, NULL, (parts).host) AS host,
    left((parts).rest, cut - 1) AS url_path,
    nullif(substr((parts).rest, cut + 2), 'null') AS url_query,
    coalesce(contains(substr((parts).rest, cut + 1), '::'), false) AS ambiguous
FROM matched
