SELECT delivered_at::DATE AS delivered_on, category, count(*) AS n_rows,
       count(*) - count(if(isnan(value), NULL, value)) AS n_missing_value,
       count(*) - count(u.indicator_id || u.region_id || date) AS n_null_key,
       count(u.region_id) - count(r.region_id) AS n_unknown_region,
       max(delivered_at::DATE - date)::INTEGER AS max_age_days
FROM observation_updates u
LEFT JOIN indicators i ON i.indicator_id = u.indicator_id
LEFT JOIN regions r ON r.region_id = u.region_id
GROUP BY ALL
