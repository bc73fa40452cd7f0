WITH assessed AS (
    SELECT
        *,
        if(contains(line_text, chr(9)), chr(9), '*_*_*_*_*_*_*_*_') AS separator,
        instr(line_text, separator) AS cut,
        CASE
            WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN regexp_matches(line_text, '[\r\n]') THEN 'line_break'
            WHEN cut = 0 THEN 'no_separator'
            WHEN cut = 1 THEN 'no_key'
        END AS problem
    FROM page_lines
)
SELECT
    out_folder,
    CASE
        WHEN regexp_full_match(out_folder, 'out_[0-9]{13}') THEN timezone('UTC', epoch_ms(out_folder[5:]::BIGINT))
    END AS written_at,
    if(problem IS NULL, left(line_text, cut - 1), NULL) AS page_key,
    if(problem IS NULL, substr(line_text, cut + length(separator)), NULL) AS html,
    problem
FROM assessed
