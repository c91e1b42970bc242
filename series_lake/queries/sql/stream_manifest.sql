-- uses: entries
SELECT * FROM entries JOIN (SELECT source_path, count(DISTINCT seq) AS n_writes FROM writes GROUP BY source_path)
    USING (source_path)
