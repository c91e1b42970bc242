-- uses: objects
SELECT feed, ingest_date, if(name = 'population.json', 'api', 'directory') AS kind,
       max(last_modified) AS ready_at, sum(size_bytes)::BIGINT AS n_bytes
FROM objects
WHERE size_bytes > 0
  AND name IN ('pr.class', 'pr.data.0.Current', 'pr.data.1.AllData', 'pr.series', 'population.json')
GROUP BY feed, ingest_date, kind
HAVING kind = 'api' OR count(DISTINCT name) = 4
