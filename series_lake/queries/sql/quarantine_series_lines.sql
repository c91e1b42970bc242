-- uses: lines
SELECT object_key, line_no,
       CASE WHEN len(fields) = 0 OR (fields[1] = 'series_id' AND starts_with(line, 'series_id')) THEN NULL
            WHEN NOT is_data THEN 'not_data'
            WHEN len(fields) < 4 THEN 'short'
            WHEN year IS NULL THEN 'bad_year'
            WHEN NOT regexp_full_match(period, 'Q0[1-5]|M0[1-9]|M1[0-3]|A01') THEN 'bad_period'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS reason,
       line
FROM lines
WHERE reason IS NOT NULL
