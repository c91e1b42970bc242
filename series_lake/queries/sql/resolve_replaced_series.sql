-- uses: chains
SELECT series_id, coalesce(outcome, 'loop') AS outcome, current_id, hops
FROM series_catalog LEFT JOIN chains USING (series_id)
