-- uses: points
WITH labelled AS (
    SELECT *, avg((value <= 0)::INT) OVER (PARTITION BY measure) > 0.05 AS signed
    FROM points LEFT JOIN series_catalog USING (series_id)
), quarters AS (
    SELECT measure, sector, p.year, p.quarter, p.tick, signed, count(*) AS n_series,
           count(*) FILTER (p.value > q.value) AS n_rising, avg(p.value - q.value) AS difference,
           geomean(if(signed, 1, p.value / q.value)) AS factor,
           p.tick - row_number() OVER (PARTITION BY measure, sector ORDER BY p.tick) AS chain
    FROM labelled AS p
    JOIN points AS q ON q.series_id = p.series_id AND q.tick = p.tick - 1
    WHERE signed OR p.value > 0 AND q.value > 0
    GROUP BY measure, sector, p.year, p.quarter, p.tick, signed
)
SELECT measure, sector, year, quarter, n_series, n_rising, if(signed, 'difference', 'ratio') AS basis,
       if(signed, difference, 100 * (factor - 1)) AS change,
       if(signed, sum(difference) OVER so_far, 100 * product(factor) OVER so_far) AS index_value,
       ((min(tick) OVER so_far - 1) >> 2)::INT AS base_year,
       (((min(tick) OVER so_far - 1) & 3) + 1)::INT AS base_quarter
FROM quarters
WINDOW so_far AS (PARTITION BY measure, sector, chain ORDER BY tick)
