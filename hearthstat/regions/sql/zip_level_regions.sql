SELECT region_id, region, nullif(regexp_extract(region, '[0-9]{5}'), '') AS zip_code
FROM regions
WHERE region_type = 'zip'
