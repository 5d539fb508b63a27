SELECT row_number() OVER (ORDER BY date NULLS FIRST, indicator_id, region_id, value)::INTEGER
           AS row_no,
       indicator_id, region_id, date, value, zip_code, state, county, city
FROM rent_model_input
QUALIFY row_no <= 5
