-- uses: attempts
SELECT host, run_date, count(*) AS n_requests, count(*) FILTER (NOT ok) AS n_failed,
       count(DISTINCT url) AS n_urls,
       n_urls - count(DISTINCT url) FILTER (ok AND attempt BETWEEN 1 AND 4) AS n_lost,
       n_urls - n_lost - count(DISTINCT url) FILTER (ok AND attempt = 1) AS n_recovered,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_elapsed_ms
FROM attempts
GROUP BY host, run_date
