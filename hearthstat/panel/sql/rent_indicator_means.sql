SELECT indicator_id, avg(value) FILTER (isfinite(value)) AS mean_value
FROM observations
WHERE starts_with(indicator_id, 'R')
GROUP BY indicator_id
ORDER BY indicator_id
LIMIT 5
