-- uses: measured
SELECT series_id, feed, max(year) AS last_year, quantile_disc(max(year), 0.5) OVER (PARTITION BY feed) AS feed_year,
       feed_year::BIGINT - last_year AS years_behind
FROM measured JOIN series_catalog USING (series_id)
WHERE replaced_by IS NULL AND feed IS NOT NULL
GROUP BY series_id, feed
QUALIFY years_behind > 1
