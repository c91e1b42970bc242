-- uses: best_years, inhabitants
SELECT series_id, nullif(title, '') AS title, nullif(sector, '') AS sector, nullif(measure, '') AS measure,
       best_year, summed_value_for_best_year, population
FROM best_years
LEFT JOIN series_catalog USING (series_id)
LEFT JOIN inhabitants ON year = best_year
WHERE series_id IS NOT NULL
