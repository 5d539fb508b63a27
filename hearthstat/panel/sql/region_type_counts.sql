SELECT region_type, count(DISTINCT r.region_id) AS n_regions,
       count(DISTINCT o.region_id) AS n_observed_regions, count(o.region_id) AS n_observations
FROM regions r
LEFT JOIN observations o ON o.region_id = r.region_id
GROUP BY region_type
