SELECT region_id, region,
       nullif(regexp_extract(region, '[0-9]{5}-[0-9]{4}'), '') AS zip_plus4,
       arg_min(token, token_no) FILTER (regexp_matches(
           translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           'county|parish|borough|municipio')) AS county_like
FROM zip_level_regions
LEFT JOIN descriptor_tokens USING (region_id)
GROUP BY region_id, region
