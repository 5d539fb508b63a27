SELECT indicator_id, region_id, date, value, zip_code, state, county, city, metro,
       population, density, indicator, category
FROM observations
JOIN region_enrich USING (region_id)
JOIN indicators USING (indicator_id)
