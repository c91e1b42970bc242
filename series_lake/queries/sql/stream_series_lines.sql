-- uses: releases
SELECT feed, ingest_date, line_no, series_id, period, year, value, footnote FROM releases
