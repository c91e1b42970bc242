-- uses: keys
SELECT feed, ingest_date, prefix, count(object_key) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes
FROM (
    SELECT feed, max(ingest_date) AS ingest_date, max(prefix) AS prefix
    FROM keys
    WHERE source = 'objects' AND ingest_date IS NOT NULL
    GROUP BY feed
)
LEFT JOIN landing_objects ON starts_with(object_key, prefix)
GROUP BY feed, ingest_date, prefix
