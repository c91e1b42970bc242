SELECT series_id, year,
       avg(value) FILTER (isfinite(value) AND period = 'Q01') AS q1,
       avg(value) FILTER (isfinite(value) AND period = 'Q02') AS q2,
       avg(value) FILTER (isfinite(value) AND period = 'Q03') AS q3,
       avg(value) FILTER (isfinite(value) AND period = 'Q04') AS q4,
       avg(value) FILTER (isfinite(value) AND period = 'Q05') AS annual
FROM observations
WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05')
GROUP BY series_id, year
