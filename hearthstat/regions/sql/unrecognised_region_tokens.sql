SELECT token, count(DISTINCT region_id) AS n_regions, count(*) AS n_occurrences,
       min(region_id) AS least_region_id
FROM region_tokens
JOIN zip_level_regions USING (region_id)
WHERE token <> '' AND true NOT IN (has_zip, is_state, is_county, is_city, is_metro)
GROUP BY token
