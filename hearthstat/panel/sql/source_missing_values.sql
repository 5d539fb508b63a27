SELECT table_name, n_rows, n_incomplete, n_incomplete > 0 AS has_missing, n_null_ids
FROM (
    SELECT 'observations' AS table_name, count(*) AS n_rows,
           count(*) - count(indicator_id || region_id || date || if(isnan(value), NULL, value))
               AS n_incomplete,
           count(*) - count(indicator_id || region_id) AS n_null_ids
    FROM observations
    UNION ALL
    SELECT 'indicators', count(*), count(*) - count(indicator_id || indicator || category),
           count(*) - count(indicator_id)
    FROM indicators
    UNION ALL
    SELECT 'regions', count(*), count(*) - count(region_type || region_id || region),
           count(*) - count(region_id)
    FROM regions
)
