-- uses: writes
SELECT object_key, last_modified, size_bytes
FROM landing_objects
ANTI JOIN writes
    ON source_path = 'lake://landing-dev/' || object_key
   AND written_at BETWEEN last_modified AND last_modified + INTERVAL 5 MINUTE
