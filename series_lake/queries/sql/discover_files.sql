-- uses: listed
SELECT feed, run_date, name, row_number() OVER (PARTITION BY feed, run_date ORDER BY name)::INT AS position,
       folder_url || name AS file_url, object_key
FROM listed
