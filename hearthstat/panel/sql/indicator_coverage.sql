SELECT indicator_id, indicator, category, count(*) AS n_rows,
       count(DISTINCT region_id) AS n_regions, min(date) AS first_date, max(date) AS last_date
FROM observations
LEFT JOIN indicators USING (indicator_id)
GROUP BY ALL
