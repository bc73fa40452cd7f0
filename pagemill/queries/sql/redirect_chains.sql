WITH RECURSIVE latest AS (
    SELECT
        target_uri AS uri,
        http_status,
        split_part(http_location, '#', 1) AS location,
        CASE
            WHEN http_status NOT IN (301, 302, 303, 307, 308) OR http_location IS NULL THEN NULL
            WHEN location LIKE '/%' AND location NOT LIKE '//%'
                THEN array_to_string(string_split(target_uri, '/')[:3], '/') || location
            ELSE location
        END AS leads_to
    FROM http_records
    WHERE target_uri IS NOT NULL AND http_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_uri ORDER BY warc_date DESC NULLS LAST, capture_id DESC) = 1
),
walks AS (
    SELECT uri AS target_uri, leads_to AS reached, [uri] AS passed FROM latest WHERE leads_to IS NOT NULL
    UNION ALL
    SELECT target_uri, leads_to, list_append(passed, reached)
    FROM walks JOIN latest ON uri = reached
    WHERE leads_to IS NOT NULL AND NOT list_contains(passed, reached)
)
SELECT
    target_uri,
    CASE WHEN leads_to IS NOT NULL THEN 'loop' WHEN uri IS NULL THEN 'unfetched' ELSE 'resolved' END AS outcome,
    if(leads_to IS NULL, reached, NULL) AS final_uri,
    if(leads_to IS NULL, len(passed), NULL) AS hops,
    if(leads_to IS NULL, http_status, NULL) AS final_status
FROM walks LEFT JOIN latest ON uri = reached
QUALIFY row_number() OVER (PARTITION BY target_uri ORDER BY len(passed) DESC) = 1
