-- uses: files
-- The snapshots that have a history file, numbered per feed.
SELECT feed, ingest_date,
       row_number() OVER (PARTITION BY feed ORDER BY ingest_date) AS edition,
       count(*) OVER (PARTITION BY feed) AS last_edition
FROM files
WHERE source = 'lines' AND name = 'pr.data.1.AllData'
