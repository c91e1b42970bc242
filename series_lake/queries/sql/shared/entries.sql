-- uses: writes
SELECT source_path, status, notes, env, updated_at
FROM writes
QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY written_at DESC NULLS LAST, seq DESC) = 1
