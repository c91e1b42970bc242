-- uses: landed
WITH days AS (
    SELECT run_date FROM feed_pages WHERE feed = 'landing/population/' AND kind = 'api' AND json_valid(page)
), newest AS (
    SELECT days.run_date, name, body
    FROM days JOIN landed ON landed.run_date <= days.run_date
    QUALIFY landed.run_date = max(landed.run_date) OVER (PARTITION BY days.run_date, feed)
), parsed AS (
    SELECT run_date, regexp_extract_all(line, '[^ \t\v\f]+') AS fields, fields[1] AS series_id,
           try_cast(trunc(try_cast(fields[2] AS DOUBLE)) AS INT) AS year, try_cast(fields[4] AS DOUBLE) AS value
    FROM (
        SELECT run_date, unnest(regexp_split_to_array(decode(body, 'replace'), '\r\n|\r|\n')) AS line
        FROM newest
        WHERE name = 'pr.data.1.AllData'
    )
    WHERE regexp_matches(line, '^[A-Za-z0-9]') AND series_id <> 'series_id'
)
SELECT run_date, series_id, year AS best_year, sum(value) AS summed_value_for_best_year
FROM parsed
GROUP BY run_date, series_id, year
QUALIFY row_number() OVER (
    PARTITION BY run_date, series_id ORDER BY sum(value) DESC NULLS LAST, year DESC NULLS LAST
) = 1
