-- uses: releases
SELECT feed, ingest_date, series_id, year AS best_year, sum(value) AS summed_value_for_best_year
FROM releases
GROUP BY feed, ingest_date, series_id, year
QUALIFY row_number() OVER (
    PARTITION BY feed, ingest_date, series_id ORDER BY sum(value) DESC NULLS LAST, year DESC NULLS LAST
) = 1
