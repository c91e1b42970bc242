-- uses: report_rows
WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run
    FROM (SELECT DISTINCT run_date FROM report_parts WHERE report = 'report_best_year')
), years AS (
    SELECT run, cell['series_id'] AS series_id,
           max(try_cast(trunc(try_cast(cell['best_year'] AS DOUBLE)) AS INT)) AS year
    FROM report_rows JOIN runs USING (run_date)
    WHERE report = 'report_best_year' AND series_id IS NOT NULL
    GROUP BY ALL
)
SELECT run_date, series_id,
       CASE WHEN earlier.run IS NULL THEN 'added' WHEN later.run IS NULL THEN 'dropped'
            WHEN earlier.year IS DISTINCT FROM later.year THEN 'moved' END AS change,
       earlier.year AS old_year, later.year AS new_year
FROM (SELECT * REPLACE (run + 1 AS run) FROM years) AS earlier
FULL JOIN years AS later USING (run, series_id)
JOIN runs USING (run)
WHERE runs.run > 1 AND change IS NOT NULL
