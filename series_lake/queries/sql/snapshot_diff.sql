-- uses: cells
SELECT feed, series_id, year, period,
       CASE WHEN earlier.edition IS NULL THEN 'added' WHEN later.edition IS NULL THEN 'removed'
            WHEN earlier.value IS DISTINCT FROM later.value THEN 'revised' END AS change,
       earlier.value AS old_value, later.value AS new_value
FROM (FROM cells WHERE edition = last_edition - 1) AS earlier
FULL JOIN (FROM cells WHERE edition = last_edition AND edition > 1) AS later USING (feed, series_id, year, period)
WHERE change IS NOT NULL
