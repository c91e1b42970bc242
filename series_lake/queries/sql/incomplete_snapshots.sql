-- uses: objects
WITH snapshots AS (
    SELECT feed, ingest_date, count(*) AS n_objects,
           ingest_date = max(ingest_date) OVER (PARTITION BY feed) AS is_newest,
           count(*) OVER (PARTITION BY feed) AS n_snapshots
    FROM objects
    GROUP BY feed, ingest_date
)
SELECT feed, ingest_date, n_objects, count(*) AS n_missing,
       string_agg(name, ',' ORDER BY name) AS missing_names, is_newest
FROM snapshots
JOIN (SELECT feed, name, count(*) AS n_copies FROM objects GROUP BY feed, name) USING (feed)
ANTI JOIN objects USING (feed, ingest_date, name)
WHERE n_copies > n_snapshots / 2
GROUP BY feed, ingest_date, n_objects, is_newest
