-- uses: releases, editions
SELECT feed, series_id, year, period, ingest_date, edition, last_edition, value, footnote
FROM releases JOIN editions USING (feed, ingest_date)
WHERE year IS NOT NULL AND period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, series_id, year, period, edition ORDER BY line_no DESC) = 1
