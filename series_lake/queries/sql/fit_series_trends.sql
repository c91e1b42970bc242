-- uses: points
SELECT series_id, count(*) AS n_points, regr_slope(value, tick / 4) AS slope,
       regr_intercept(value, tick / 4) + slope * max(tick / 4) AS fitted_last,
       CASE WHEN min(value) < max(value) THEN regr_r2(value, tick / 4) END AS r_squared
FROM points
GROUP BY series_id
HAVING n_points >= 8
