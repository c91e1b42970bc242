-- uses: objects
SELECT feed, ingest_date, count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes,
       CASE WHEN rank() OVER (PARTITION BY feed ORDER BY ingest_date DESC) <= 7 THEN 'keep_recent'
            WHEN ingest_date = max(ingest_date) OVER (PARTITION BY feed, yearweek(ingest_date)) THEN 'keep_weekly'
            ELSE 'expire' END AS action
FROM objects
GROUP BY feed, ingest_date
