-- uses: measured
SELECT measure, ['sector_year', 'sector', 'year', 'all'][grouping(sector, year) + 1] AS grain, sector, year,
       count(DISTINCT series_id) AS n_series, count(*) AS n_values, avg(value) AS mean_value
FROM measured LEFT JOIN series_catalog USING (series_id)
GROUP BY measure, CUBE (sector, year)
