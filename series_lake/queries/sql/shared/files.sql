-- uses: keys
-- The regular keys, marked if they lie in their feed's newest folder.
SELECT source, object_key, feed, ingest_date, name,
       ingest_date = max(ingest_date) OVER (PARTITION BY source, feed) AS is_newest
FROM keys
QUALIFY name IS NOT NULL
