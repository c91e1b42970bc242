-- uses: measured
SELECT series_id, year, avg(value) FILTER (period = 'Q05') AS annual_value,
       avg(value) FILTER (period <> 'Q05') AS quarter_mean, annual_value - quarter_mean AS difference
FROM (SELECT series_id, year, period, avg(value) AS value FROM measured GROUP BY series_id, year, period)
WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05')
GROUP BY series_id, year
HAVING count(*) = 5 AND abs(difference) > 0.1
