-- uses: figures
WITH levels AS (
    SELECT feed, year, ln(max(population)) AS level
    FROM figures
    WHERE is_newest AND year BETWEEN 1 AND 9999 AND population > 0
    GROUP BY feed, year
), fits AS (
    SELECT feed, max(year) + unnest([1, 2, 3]) AS later_year,
           regr_intercept(level, year) AS intercept, regr_slope(level, year) AS slope
    FROM levels
    GROUP BY feed
    HAVING count(*) >= 3
)
SELECT feed, later_year AS year, exp(intercept + slope * later_year) AS projected FROM fits
