-- http_records with URL parts, fetch time, key, charset and reject reason; shared by other statements.
-- SQL can't ask the JVM which charsets it knows, so the usable ones are those that crawls commonly name.
WITH matched AS (
    SELECT
        *,
        regexp_extract(
            split_part(target_uri, '#', 1),
            '(?s)^([^:]*):(//[^/?]*)?([^?]*)(\?.*)?$',
            ['scheme', 'authority', 'path', 'query']
        ) AS uri,
        regexp_replace((uri).authority[3:], '^[^@]*@', '') AS server,
        lower((uri).scheme) IN ('http', 'https', 'ftp', 'file', 'mailto')
            AND regexp_full_match(server, '(\[[^\]]*\]|[^:]*)(:[0-9]*)?') AS is_url,
        regexp_extract(
            lower(http_date),
            '^([a-z]+), +(\d\d?) +([a-z]+) +(\d{4}) +(\d\d?):(\d\d?):(\d\d?) +([^ ]+)',
            ['weekday', 'day', 'month', 'year', 'hour', 'minute', 'second', 'zone']
        ) AS dated,
        CASE
            WHEN (dated).zone IN ('gmt', 'utc', 'wet') THEN 0
            WHEN (dated).zone IN ('cet', 'west', 'bst') THEN 60
            WHEN (dated).zone IN ('cest', 'eet') THEN 120
            WHEN (dated).zone = 'eest' THEN 180
            WHEN (dated).zone = 'edt' THEN -240
            WHEN (dated).zone IN ('est', 'cdt') THEN -300
            WHEN (dated).zone IN ('cst', 'mdt') THEN -360
            WHEN (dated).zone IN ('mst', 'pdt') THEN -420
            WHEN (dated).zone = 'pst' THEN -480
            WHEN regexp_full_match((dated).zone, '([+-]([01]\d|2[0-3])|gmt[+-]([01]\d|2[0-3]):)[0-5]\d')
                THEN if(contains((dated).zone, '-'), -1, 1)
                    * (regexp_extract((dated).zone, '\d\d')::INT * 60 + (dated).zone[-2:]::INT)
        END AS zone_minutes,
        list_filter(
            string_split(regexp_replace(content_type, '["'']', '', 'g'), ';'),
            lambda piece: contains(piece, 'charset') AND regexp_matches(piece, '[=:]')
        )[-1] AS declaration
    FROM http_records
),
derived AS (
    SELECT
        * EXCLUDE (uri, server, is_url, dated, zone_minutes, declaration),
        if(is_url, lower((uri).scheme), NULL) AS protocol,
        if(is_url, regexp_extract(server, '^(\[[^\]]*\]|[^:]*)(:[0-9]*)?$', 1), NULL) AS host,
        if(is_url, (uri).path, NULL) AS url_path,
        if(is_url AND (uri).query <> '', (uri).query[2:], NULL) AS url_query,
        CASE WHEN try_strptime((dated).weekday, ['%a', '%A']) IS NOT NULL THEN timezone(
            'UTC',
            try_strptime((dated).year || ' ' || (dated).month, ['%Y %b', '%Y %B'])
                + to_days(try_cast((dated).day AS INT) - 1)
                + to_minutes(try_cast((dated).hour AS INT) * 60 + try_cast((dated).minute AS INT) - zone_minutes)
                + to_seconds(try_cast((dated).second AS INT))
        ) END AS fetched_at,
        coalesce(declaration[instr(declaration, if(contains(declaration, '='), '=', ':')) + 1:], 'UTF-8') AS charset,
        declaration IS NOT NULL AS declared,
        coalesce(contains(content_type, 'text/html'), false) AS is_html,
        coalesce(regexp_full_match(target_uri, '[A-Za-z][A-Za-z0-9+.-]*:[^\x00-\x20\x7F]*'), false) AS has_uri
    FROM matched
)
SELECT
    *,
    lower(coalesce(host, '')) AS site,
    if(protocol IS NULL, target_uri, concat_ws('::', protocol, host, url_path, coalesce(url_query, 'null'))) AS address,
    strftime(timezone('UTC', fetched_at), '%Y%M%d%I%M%S') AS stamp,
    CASE
        WHEN read_error IS NOT NULL THEN 'bad_record'
        WHEN NOT has_http THEN 'no_http'
        WHEN NOT is_html THEN 'not_html'
        WHEN NOT has_uri THEN 'bad_uri'
        WHEN body IS NULL THEN 'bad_body'
        WHEN strlen(charset) <> length(charset) OR NOT regexp_full_match(
            lower(charset),
            'utf-?8|utf-16(le|be)?|(us-)?ascii|latin[1-59]|iso-8859-([1-9]|1[356])|(windows-|cp)125[0-8]|koi8-[ru]'
                || '|gb(k|2312|18030)|big5|shift_jis|euc-(jp|kr)'
        ) THEN 'bad_charset'
    END AS reject_reason
FROM derived
