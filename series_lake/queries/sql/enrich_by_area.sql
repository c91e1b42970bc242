-- uses: releases, figures
SELECT feed, population_feed, series_id, period, year, value, population
FROM releases
LEFT JOIN feeds USING (feed)
LEFT JOIN (SELECT feed AS population_feed, year, population FROM figures WHERE is_newest)
    USING (population_feed, year)
WHERE is_newest
