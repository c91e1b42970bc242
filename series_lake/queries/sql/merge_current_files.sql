-- uses: lines
WITH changes AS (
    SELECT series_id, period, year, value
    FROM lines
    WHERE is_data AND is_newest AND name = 'pr.data.0.Current' AND year IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, year, period ORDER BY ingest_date DESC, feed DESC, line_no DESC
    ) = 1
)
SELECT *, 'kept' AS origin FROM observations ANTI JOIN changes USING (series_id, year, period)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN observations USING (series_id, year, period)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN observations USING (series_id, year, period)
