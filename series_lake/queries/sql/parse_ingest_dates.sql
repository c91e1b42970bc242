-- uses: keys
SELECT object_key, feed, ingest_date, prefix, coalesce(starts_with(object_key, prefix), false) AS in_place
FROM keys
WHERE source = 'objects'
