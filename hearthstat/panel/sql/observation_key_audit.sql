SELECT indicator_id, region_id, date, count(*) AS n_rows,
       count(DISTINCT [value]) AS n_distinct_values,
       if(count(DISTINCT [value]) = 1, 'repeat', 'conflict') AS kind,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM observations
WHERE indicator_id IS NOT NULL AND region_id IS NOT NULL AND date IS NOT NULL
GROUP BY indicator_id, region_id, date
HAVING count(*) > 1
