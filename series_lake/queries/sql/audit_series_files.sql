-- uses: lines
SELECT *, lag(n_rows) OVER (PARTITION BY feed ORDER BY ingest_date) AS previous_rows,
       coalesce(n_rows < 0.9 * previous_rows, false) AS shrunk
FROM (
    SELECT feed, ingest_date, count(*) AS n_lines, count(*) FILTER (is_data) AS n_rows,
           count(DISTINCT series_id) FILTER (is_data) AS n_series,
           count(*) FILTER (is_data AND year IS NULL) AS n_null_years,
           count(*) FILTER (is_data AND value IS NULL) AS n_null_values,
           n_rows - count(DISTINCT (series_id, year, period)) FILTER (is_data) AS n_repeats
    FROM lines
    WHERE name = 'pr.data.1.AllData'
    GROUP BY feed, ingest_date
)
