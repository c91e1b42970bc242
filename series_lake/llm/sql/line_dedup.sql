-- Every document without the lines that a later occurrence of a three-line passage covers.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
passages AS (
    SELECT doc_id, number, line || chr(10) || lead(line) OVER down || chr(10) || lead(line, 2) OVER down AS passage
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
),
repeats AS (
    SELECT doc_id, number,
        passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1 AS repeated
    FROM passages
),
coverage AS (
    SELECT doc_id, number, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY number ROWS 2 PRECEDING) AS covered
    FROM repeats
),
-- A blank line goes if the nearest lines with a word above and below it both go.
marked AS (
    SELECT doc_id, number, line,
        (
            last_value(covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
            AND last_value(covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC)
        ) IS TRUE AS removed
    FROM lines LEFT JOIN coverage USING (doc_id, number)
),
shortened AS (
    SELECT doc_id,
        string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed) AS kept,
        count(*) AS n_lines,
        count(*) FILTER (removed) AS n_removed_lines
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id,
    CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN shortened USING (doc_id)
