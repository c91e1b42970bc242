-- uses: listed
SELECT feed, run_date
FROM feed_pages ANTI JOIN (FROM listed WHERE body IS NULL) USING (feed, run_date)
WHERE kind = 'directory' AND page IS NOT NULL
