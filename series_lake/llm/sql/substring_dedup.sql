-- The words that each document loses to 35-word passages that start anywhere else too.
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number, len(words) AS n_words FROM split
),
passages AS (
    SELECT doc_id, number, word,
        CASE WHEN number + 34 <= n_words THEN string_agg(word, ' ') OVER onward END AS passage
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (
    SELECT doc_id, number, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM passages
),
marked AS (
    SELECT doc_id, number, word,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY number ROWS 34 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
