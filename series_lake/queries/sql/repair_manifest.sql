-- uses: entries, objects
SELECT *, false AS added FROM entries
UNION ALL
SELECT 'lake://landing-dev/' || object_key AS path, 'SUCCESS', 'repair', 'dev',
       strftime(last_modified, '%Y-%m-%dT%H:%M:%S'), true
FROM objects
WHERE path NOT IN (SELECT source_path FROM entries)
