-- uses: points
WITH centres AS (
    SELECT series_id, median(value) AS median_value FROM points GROUP BY series_id HAVING count(*) >= 8
), spreads AS (
    SELECT series_id, median_value, median(abs(value - median_value)) AS mad
    FROM points JOIN centres USING (series_id)
    GROUP BY series_id, median_value
)
SELECT series_id, year, quarter, value, median_value, mad, 0.6745 * (value - median_value) / mad AS score
FROM points JOIN spreads USING (series_id)
WHERE mad > 0 AND abs(score) > 3.5
