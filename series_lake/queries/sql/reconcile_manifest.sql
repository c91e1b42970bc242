-- uses: writes
SELECT object_key,
       CASE WHEN recorded.object_key IS NULL THEN 'unrecorded'
            WHEN landing_objects.object_key IS NULL THEN 'missing_object'
            WHEN recorded_at IS NULL OR recorded_at < last_modified THEN 'outdated' END AS problem,
       last_modified, recorded_at
FROM landing_objects
FULL JOIN (
    SELECT source_path[length('lake://landing-dev/') + 1:] AS object_key, max(written_at) AS recorded_at
    FROM writes
    WHERE starts_with(source_path, 'lake://landing-dev/')
    GROUP BY source_path
) AS recorded USING (object_key)
WHERE problem IS NOT NULL
