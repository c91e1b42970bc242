-- uses: landed
SELECT object_key, generate_subscripts(lines, 1) AS line_no, rtrim(unnest(lines), e'\r\n') AS line
FROM (
    SELECT object_key, regexp_extract_all(decode(body, 'replace'), '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS lines
    FROM landed
    WHERE name IN ('pr.data.1.AllData', 'pr.data.0.Current')
)
