-- uses: feed_pages
SELECT names.*, prefix || name AS object_key, fetched.body
FROM (
    SELECT feed, run_date, prefix,
           regexp_replace(regexp_replace(url, '[?#].*', '', 's'), '[^/]*$', '') AS folder_url,
           unnest(list_distinct(regexp_extract_all(page, 'pr\.[A-Za-z0-9_.]+'))) AS name
    FROM feed_pages
    WHERE kind = 'directory'
) AS names
LEFT JOIN fetched ON fetched.url = folder_url || name AND fetched.run_date = names.run_date
