SELECT * FROM observations WHERE series_id IS NOT NULL AND year IS NOT NULL AND isfinite(value)
