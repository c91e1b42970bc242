-- uses: fetched
SELECT url, run_date, fetched.attempt IS NOT NULL AS ok, coalesce(fetched.attempt, 4) AS attempts,
       if(ok, 200, fourth.status) AS status, if(ok, fetched.error_text, fourth.error_text) AS error_text,
       [0, 10, 30, 70][attempts] AS backoff_s, octet_length(body) AS n_bytes, sha256(body) AS sha256
FROM (SELECT DISTINCT url, run_date FROM http_responses)
LEFT JOIN fetched USING (url, run_date)
LEFT JOIN (SELECT DISTINCT url, run_date, status, error_text FROM http_responses WHERE attempt = 4) AS fourth
    USING (url, run_date)
