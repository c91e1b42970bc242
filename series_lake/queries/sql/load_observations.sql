-- uses: releases
SELECT feed, series_id, period, year, value FROM releases WHERE is_newest
