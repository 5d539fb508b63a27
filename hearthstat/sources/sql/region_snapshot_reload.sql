SELECT region_id,
       nullif(nullif(region_type, ''), 'NA') AS region_type,
       nullif(nullif(region, ''), 'NA') AS region
FROM regions
