SELECT CASE WHEN o.region_id IS NULL THEN 'null_region'
            WHEN r.region_id IS NULL THEN 'unknown_region'
            WHEN r.region_type IS DISTINCT FROM 'zip' THEN 'not_zip_level'
            WHEN o.indicator_id IS NULL THEN 'null_indicator'
            WHEN i.indicator_id IS NULL THEN 'unknown_indicator'
            ELSE 'kept'
       END AS outcome,
       year(date)::INTEGER AS year, count(*) AS n_rows, count(DISTINCT o.region_id) AS n_regions
FROM observations o
LEFT JOIN regions r ON r.region_id = o.region_id
LEFT JOIN indicators i ON i.indicator_id = o.indicator_id
GROUP BY ALL
