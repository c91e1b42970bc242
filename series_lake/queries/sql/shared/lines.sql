-- uses: files
-- The lines of both data files in every snapshot, with their fields.
SELECT object_key, feed, ingest_date, name, is_newest, line_no, line,
       regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS fields,
       regexp_matches(line, '^[A-Za-z0-9]') AND fields[1] <> 'series_id' AS is_data,
       fields[1] AS series_id,
       fields[3] AS period,
       CASE WHEN NOT contains(fields[2], '_')
            THEN try_cast(trunc(try_cast(fields[2] AS DOUBLE)) AS INT) END AS year,
       CASE WHEN NOT contains(fields[4], '_') THEN try_cast(fields[4] AS DOUBLE) END AS value,
       fields[5] AS footnote
FROM files JOIN series_lines USING (object_key)
WHERE source = 'lines' AND name IN ('pr.data.1.AllData', 'pr.data.0.Current')
