-- uses: points
WITH residuals AS (
    SELECT p.series_id, p.quarter, p.value - sum(q.value / if(abs(q.tick - p.tick) = 2, 8, 4)) AS residual
    FROM points AS p JOIN points AS q ON q.series_id = p.series_id AND q.tick BETWEEN p.tick - 2 AND p.tick + 2
    GROUP BY p.series_id, p.tick, p.quarter, p.value
    HAVING count(*) = 5
), effects AS (
    SELECT series_id, quarter, avg(residual) - avg(avg(residual)) OVER (PARTITION BY series_id) AS seasonal
    FROM residuals
    GROUP BY series_id, quarter
    QUALIFY count(*) OVER (PARTITION BY series_id) = 4
)
SELECT series_id, year, quarter, value, seasonal, value - seasonal AS adjusted
FROM points JOIN effects USING (series_id, quarter)
