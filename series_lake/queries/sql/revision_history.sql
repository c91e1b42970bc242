-- uses: cells
WITH islands AS (
    SELECT *, edition - row_number() OVER (PARTITION BY feed, series_id, year, period, value ORDER BY edition)
                  AS island
    FROM cells
), spans AS (
    SELECT feed, series_id, year, period, value, min(ingest_date) AS valid_from, max(edition) + 1 AS edition
    FROM islands
    GROUP BY feed, series_id, year, period, value, island
)
SELECT feed, series_id, year, period,
       row_number() OVER (PARTITION BY feed, series_id, year, period ORDER BY valid_from)::INT AS version,
       value, valid_from, editions.ingest_date AS valid_to
FROM spans LEFT JOIN editions USING (feed, edition)
