-- uses: records
WITH fields AS (
    SELECT feed, ingest_date, member.key AS field, member.type
    FROM records, LATERAL json_each(record) AS member
    WHERE json_type(record) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY feed, ingest_date, record_no, member.key ORDER BY member.id) = 1
)
SELECT feed, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS n_records, min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM fields
GROUP BY ALL
