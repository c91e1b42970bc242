-- uses: figures
SELECT feed, year, population FROM figures WHERE is_newest
