-- One row per model input row and categorical predictor.
SELECT indicator_id, region_id,
       unnest(['indicator_id', 'zip_code', 'state', 'county', 'city', 'category']) AS feature,
       unnest([indicator_id, zip_code, state, county, city, category]) AS label,
       unnest(range(6)) AS block
FROM rent_model_input
