-- uses: lines, editions
WITH figures AS (
    SELECT *, name = 'pr.data.0.Current' AS is_recent
    FROM lines SEMI JOIN editions USING (feed, ingest_date)
    WHERE is_data AND year IS NOT NULL AND period IS NOT NULL AND name IN ('pr.data.0.Current', 'pr.data.1.AllData')
), last_lines AS (
    SELECT feed, ingest_date, series_id, year, period, is_recent, value
    FROM figures
    QUALIFY line_no = max(line_no) OVER (PARTITION BY object_key, series_id, year, period)
), years AS (
    SELECT feed, ingest_date, year, count(*) FILTER (is_recent) AS n_recent, count(*) - n_recent AS n_history,
           first(year) OVER (PARTITION BY feed, ingest_date ORDER BY n_recent DESC, year DESC) AS fullest_year
    FROM figures SEMI JOIN (FROM lines WHERE name = 'pr.data.0.Current') USING (feed, ingest_date)
    GROUP BY feed, ingest_date, year
), spans AS (
    SELECT feed, ingest_date, max(year) FILTER (year < fullest_year AND 2 * n_recent < n_history) AS last_old_year
    FROM years
    GROUP BY feed, ingest_date
), compared AS (
    SELECT feed, ingest_date, series_id, year, period, recent.value AS recent_value, history.value AS history_value,
           CASE WHEN history.is_recent IS NULL THEN 'not_in_history'
                WHEN recent.is_recent IS NULL THEN 'not_in_recent'
                WHEN recent.value IS DISTINCT FROM history.value THEN 'differs' END AS problem
    FROM (FROM last_lines WHERE is_recent) AS recent
    FULL JOIN (FROM last_lines WHERE NOT is_recent) AS history USING (feed, ingest_date, series_id, year, period)
)
SELECT compared.*
FROM compared JOIN spans USING (feed, ingest_date)
WHERE problem <> 'not_in_recent' OR problem IS NOT NULL AND coalesce(year > last_old_year, true)
