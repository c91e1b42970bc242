-- uses: report_rows
SELECT run_date, cell['series_id'] AS series_id,
       try_cast(trunc(try_cast(cell['best_year'] AS DOUBLE)) AS INT) AS best_year,
       try_cast(cell['summed_value_for_best_year'] AS DOUBLE) AS summed_value_for_best_year
FROM report_rows
WHERE report = 'report_best_year'
  AND run_date = (SELECT max(run_date) FROM report_parts WHERE report = 'report_best_year')
