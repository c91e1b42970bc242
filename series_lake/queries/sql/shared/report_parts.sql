SELECT regexp_extract(
           object_key, '^analytics/reports/run_date=(\d{4}-\d\d-\d\d)/([^/]+)\.csv/[^_.]', ['day', 'report']
       ) AS place,
       try_cast(place['day'] AS DATE) AS run_date,
       place['report'] AS report,
       list_transform(
           regexp_extract_all(content, '[^\r\n]+'),
           lambda line: list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda field: nullif(replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'), '')
           )
       ) AS lines
FROM report_files
WHERE run_date IS NOT NULL
