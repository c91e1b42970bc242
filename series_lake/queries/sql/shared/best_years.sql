SELECT series_id, year AS best_year, sum(value) AS summed_value_for_best_year
FROM observations
GROUP BY series_id, year
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY sum(value) DESC NULLS LAST, year DESC NULLS LAST) = 1
