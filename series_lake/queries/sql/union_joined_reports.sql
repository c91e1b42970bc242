-- uses: report_rows
SELECT run_date, cell['series_id'] AS series_id, cell['period'] AS period,
       try_cast(trunc(try_cast(cell['year'] AS DOUBLE)) AS INT) AS year,
       try_cast(cell['value'] AS DOUBLE) AS value,
       try_cast(trunc(try_cast(cell['population'] AS DOUBLE)) AS BIGINT) AS population,
       cell['env'] AS env
FROM report_rows
WHERE report = 'report_joined'
