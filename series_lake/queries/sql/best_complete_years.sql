-- uses: points
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY sum(value) DESC, year DESC)::INT AS position,
       year, sum(value) AS year_total, count(*) OVER (PARTITION BY series_id) AS n_complete_years
FROM points
GROUP BY series_id, year
HAVING count(*) = 4
QUALIFY position <= 3
