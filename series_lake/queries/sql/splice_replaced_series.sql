-- uses: points, chains
SELECT coalesce(chains.current_id, series_id) AS current_id, year, quarter, series_id AS source_id, value
FROM points LEFT JOIN chains USING (series_id)
QUALIFY row_number() OVER (
    PARTITION BY coalesce(chains.current_id, series_id), tick ORDER BY coalesce(hops, 0), series_id
) = 1
