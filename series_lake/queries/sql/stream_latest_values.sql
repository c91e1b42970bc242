-- uses: cells
SELECT feed, series_id, year, period, value, ingest_date, min(ingest_date) OVER cell AS first_seen
FROM cells
WINDOW cell AS (PARTITION BY feed, series_id, year, period)
QUALIFY ingest_date = max(ingest_date) OVER cell
