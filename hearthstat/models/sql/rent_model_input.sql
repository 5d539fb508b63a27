SELECT * EXCLUDE (metro)
FROM price_panel
WHERE category = 'Rentals' AND state IS NOT NULL AND isfinite(density) AND isfinite(value)
