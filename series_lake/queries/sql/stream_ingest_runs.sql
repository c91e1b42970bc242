-- uses: writes
WITH timed AS (
    SELECT split_part(source_path, 'ingest_dt=', 1) AS feed_path, source_path, written_at
    FROM writes
    WHERE written_at IS NOT NULL AND contains(source_path, 'ingest_dt=')
), gaps AS (
    SELECT *, written_at > lag(written_at) OVER (PARTITION BY feed_path ORDER BY written_at) + INTERVAL 5 MINUTE
                  AS after_gap
    FROM timed
)
SELECT feed_path, min(written_at) AS started_at, max(written_at) AS ended_at, count(*) AS n_writes,
       count(DISTINCT source_path) AS n_paths
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY feed_path ORDER BY written_at) AS run FROM gaps)
GROUP BY feed_path, run
