SELECT 'observations' AS stage, count(*) AS n_rows FROM observations
UNION ALL SELECT 'regions', count(*) FROM regions
UNION ALL SELECT 'zip_regions', count(*) FROM region_parse
UNION ALL SELECT 'enriched_regions', count(*) FROM region_enrich
UNION ALL SELECT 'with_region', count(*) FROM observations JOIN region_enrich USING (region_id)
UNION ALL SELECT 'panel', count(*) FROM price_panel
UNION ALL SELECT 'home_values', count(*) FROM price_panel WHERE category = 'Home values'
UNION ALL SELECT 'rentals', count(*) FROM price_panel WHERE category = 'Rentals'
UNION ALL SELECT 'model_input', count(*) FROM rent_model_input
