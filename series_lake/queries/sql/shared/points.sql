-- uses: measured
SELECT series_id, year, period[3]::INT AS quarter, year::BIGINT * 4 + period[3]::INT - 1 AS tick,
       avg(value) AS value
FROM measured
WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
GROUP BY series_id, year, period
