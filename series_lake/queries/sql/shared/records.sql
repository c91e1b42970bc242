-- uses: files
SELECT feed, ingest_date, is_newest, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
FROM (
    SELECT feed, ingest_date, is_newest,
           CASE WHEN json_valid(content) THEN content END AS document,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                WHEN json_exists(document, '$.data') THEN json_extract(document, '$.data[*]')
                WHEN json_type(document) = 'OBJECT' THEN [document::JSON] END AS records
    FROM files JOIN population_docs USING (object_key)
    WHERE source = 'documents' AND name = 'population.json'
)
