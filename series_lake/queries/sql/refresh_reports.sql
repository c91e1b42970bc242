-- uses: releases, figures
SELECT 'joined' AS report, series_id, period, year, value, population
FROM releases
LEFT JOIN (SELECT year, population FROM figures WHERE is_newest AND feed = 'landing/population/') USING (year)
WHERE is_newest
UNION ALL
SELECT 'best_year', series_id, NULL, year, sum(value), NULL
FROM releases
WHERE is_newest
GROUP BY series_id, year
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY sum(value) DESC NULLS LAST, year DESC NULLS LAST) = 1
