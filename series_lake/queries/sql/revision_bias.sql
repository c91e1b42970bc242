-- uses: cells
WITH histories AS (
    SELECT feed, list(value ORDER BY edition) AS figures,
           first(footnote ORDER BY edition) IS NOT DISTINCT FROM 'P' AS preliminary,
           figures[-1] - figures[1] AS revision, 100 * revision / nullif(abs(figures[1]), 0) AS pct
    FROM cells
    WHERE isfinite(value)
    GROUP BY feed, series_id, year, period
    HAVING count(*) > 1
)
SELECT feed, preliminary, count(*) AS n_cells, count(*) FILTER (revision > 0) AS n_raised,
       count(*) FILTER (revision < 0) AS n_lowered,
       quantile_disc(pct, 0.5) FILTER (revision <> 0) AS median_revision_pct, avg(pct) AS mean_revision_pct,
       avg(abs(pct)) AS mean_abs_revision_pct
FROM histories
GROUP BY feed, preliminary
