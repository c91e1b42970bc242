-- uses: report_parts
SELECT run_date, report, map(header, list_resize(fields, len(header))) AS cell
FROM (SELECT run_date, report, lines[1] AS header, unnest(lines[2:]) AS fields FROM report_parts)
