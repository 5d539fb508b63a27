SELECT * FROM observations
WHERE indicator_id IS NOT NULL AND region_id IS NOT NULL AND date IS NOT NULL AND isfinite(value)
