SELECT region_id, zip_code,
       arg_min(token, token_no) FILTER (is_state) AS state,
       arg_min(token, token_no) FILTER (is_county) AS county,
       arg_min(token, token_no) FILTER (is_city) AS city,
       arg_min(token, token_no) FILTER (is_metro) AS metro
FROM zip_level_regions
LEFT JOIN region_tokens USING (region_id)
GROUP BY region_id, zip_code
