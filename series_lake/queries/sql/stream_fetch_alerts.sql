-- uses: attempts
SELECT host, time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, count(*) AS n_requests,
       count(*) FILTER (NOT ok) AS n_failed, n_failed >= 3 AND n_failed * 5 >= n_requests AS alert
FROM attempts
GROUP BY host, window_start
