SELECT series_id, year, sum(value) AS year_sum FROM observations GROUP BY series_id, year
