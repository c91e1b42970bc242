-- Every key of the three landing tables: its feed, its date if it is dated, its name if it is regular.
SELECT source, object_key, feed, ingest_date,
       feed || 'ingest_dt=' || strftime(ingest_date, '%Y/%m/%d/') AS prefix,
       CASE WHEN starts_with(object_key, prefix)
            THEN nullif(object_key[length(prefix) + 1:], '') END AS name
FROM (
    SELECT source, object_key,
           nullif(instr(object_key, 'ingest_dt='), 0) AS marker,
           left(object_key, marker - 1) AS feed,
           regexp_extract(substr(object_key, marker + 10), '^\d{4}(/\d\d){0,2}') AS digits,
           CASE WHEN digits >= '0001'
                THEN try_strptime(left(digits || '/01/01', 10), '%Y/%m/%d')::DATE END AS ingest_date
    FROM (
        SELECT 'objects' AS source, object_key FROM landing_objects
        UNION SELECT 'lines', object_key FROM series_lines
        UNION SELECT 'documents', object_key FROM population_docs
    )
)
