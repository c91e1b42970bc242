-- uses: fetched
-- Each feed on each run day, with the text at its URL, or null if the fetch failed.
SELECT feed, kind, url, run_date, body, decode(body, 'replace') AS page,
       feed || 'ingest_dt=' || strftime(run_date, '%Y/%m/%d/') AS prefix
FROM (SELECT *, unnest((SELECT list(DISTINCT run_date) FROM http_responses)) AS run_date FROM feeds)
LEFT JOIN fetched USING (url, run_date)
