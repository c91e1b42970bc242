-- The body of each successful fetch.
SELECT url, run_date, attempt, error_text, coalesce(body, ''::BLOB) AS body
FROM http_responses
WHERE status = 200 AND attempt BETWEEN 1 AND 4
QUALIFY row_number() OVER (PARTITION BY url, run_date ORDER BY attempt) = 1
