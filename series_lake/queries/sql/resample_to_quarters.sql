-- uses: points
WITH months AS (
    SELECT series_id, year, (period[2:]::INT + 2) // 3 AS quarter, avg(value) AS value
    FROM measured
    WHERE regexp_full_match(period, 'M0[1-9]|M1[0-2]')
    GROUP BY series_id, year, period
)
SELECT series_id, year, quarter, value, 'quarter' AS basis FROM points
UNION ALL
SELECT series_id, year, quarter, avg(value), 'months'
FROM months ANTI JOIN points USING (series_id, year, quarter)
GROUP BY series_id, year, quarter
HAVING count(*) = 3
