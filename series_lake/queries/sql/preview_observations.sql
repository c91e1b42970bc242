SELECT row_number() OVER (
           ORDER BY series_id NULLS LAST, year NULLS LAST, period NULLS LAST, value NULLS LAST
       )::INT AS position,
       series_id, period, year, value
FROM observations
QUALIFY position <= 5
