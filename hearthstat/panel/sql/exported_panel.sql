-- The panel as it comes back from CSV, where NaN and empty text are empty fields.
SELECT nullif(indicator_id, '') AS indicator_id, region_id, date,
       if(isnan(value), NULL, value) AS value, zip_code,
       nullif(state, '') AS state, nullif(county, '') AS county,
       nullif(city, '') AS city, nullif(metro, '') AS metro,
       population, if(isnan(density), NULL, density) AS density,
       nullif(indicator, '') AS indicator, category
FROM price_panel
