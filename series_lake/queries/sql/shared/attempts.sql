SELECT DISTINCT url, run_date, attempt, requested_at, elapsed_ms, status IS NOT DISTINCT FROM 200 AS ok,
       lower(regexp_split_to_array(substr(url, nullif(instr(url, '://'), 0) + 3), '[/?#]')[1]) AS host
FROM http_responses
