-- uses: objects
WITH days AS (
    SELECT feed, ingest_date, max(ingest_date) OVER () AS today,
           ingest_date - lag(ingest_date) OVER (PARTITION BY feed ORDER BY ingest_date) - 1 AS gap
    FROM (SELECT DISTINCT feed, ingest_date FROM objects)
)
SELECT feed, count(ingest_date) AS n_snapshots, min(ingest_date) AS first_date, max(ingest_date) AS last_date,
       (max(today) - last_date)::INT AS days_stale,
       (max(today) - first_date + 1 - n_snapshots)::INT AS missed_days,
       greatest(max(gap), days_stale)::INT AS longest_outage
FROM feeds LEFT JOIN days USING (feed)
GROUP BY feed
