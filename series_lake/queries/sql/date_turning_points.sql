-- uses: points
WITH runs AS (
    SELECT *, tick - row_number() OVER (PARTITION BY series_id ORDER BY tick) AS run FROM points
), candidates AS (
    SELECT *, CASE WHEN value > max(value) OVER around THEN 'peak' WHEN value < min(value) OVER around THEN 'trough' END AS kind
    FROM runs
    WINDOW around AS (PARTITION BY series_id, run ORDER BY tick ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(*) OVER around = 4 AND kind IS NOT NULL
), streaks AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, run ORDER BY tick)
            - row_number() OVER (PARTITION BY series_id, run, kind ORDER BY tick) AS streak
    FROM candidates
), kept AS (
    FROM streaks
    QUALIFY row_number() OVER (PARTITION BY series_id, run, kind, streak ORDER BY if(kind = 'peak', -value, value), tick) = 1
)
SELECT series_id, year, quarter, kind, value, (tick - lag(tick) OVER in_run)::INT AS phase_quarters,
       value - lag(value) OVER in_run AS phase_change
FROM kept
WINDOW in_run AS (PARTITION BY series_id, run ORDER BY tick)
