-- uses: records
SELECT feed, ingest_date, is_newest,
       '/' || list_filter(json_keys(record), lambda k: lower(k) = 'year')[1] AS year_path,
       '/' || list_filter(json_keys(record), lambda k: lower(k) = 'population')[1] AS population_path,
       try_cast(trunc(try_cast(record ->> year_path AS DOUBLE)) AS INT) AS year,
       try_cast(trunc(try_cast(record ->> population_path AS DOUBLE)) AS BIGINT) AS population
FROM records
