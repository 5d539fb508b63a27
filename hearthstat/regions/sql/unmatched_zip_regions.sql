SELECT region_id, zip_code, zip, state,
       CASE WHEN zip IS NOT NULL THEN 'no_state'
            WHEN zip_code IS NOT NULL THEN 'not_listed'
            ELSE 'no_zip'
       END AS reason
FROM region_parse
LEFT JOIN zip_geo ON zip = zip_code::BIGINT
WHERE state_id IS NULL
