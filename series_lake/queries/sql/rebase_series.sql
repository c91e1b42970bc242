-- uses: points
SELECT series_id, year, quarter, 100 * value / base AS index_value
FROM points
JOIN (
    SELECT series_id, avg(value) AS base
    FROM points
    WHERE year = 2017
    GROUP BY series_id
    HAVING count(*) = 4 AND min(value) > 0
) USING (series_id)
