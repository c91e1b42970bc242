-- uses: objects
WITH copies AS (
    SELECT *, size_bytes <> lag(size_bytes) OVER by_date OR etag <> lag(etag) OVER by_date AS changed,
           size_bytes = lag(size_bytes) OVER by_date AND etag = lag(etag) OVER by_date AS repeated
    FROM objects
    WINDOW by_date AS (PARTITION BY feed, name ORDER BY ingest_date)
)
SELECT feed, name, count(*) AS n_copies, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (changed) AS n_changed, max(ingest_date) FILTER (changed) AS last_changed,
       coalesce(sum(size_bytes) FILTER (repeated), 0)::BIGINT AS repeated_bytes
FROM copies
GROUP BY feed, name
