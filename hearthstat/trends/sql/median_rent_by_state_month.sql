SELECT indicator_id, state, date_trunc('month', date)::DATE AS month,
       median(value) AS median_rent, count(*) AS n_values, count(DISTINCT region_id) AS n_regions
FROM panel_values
WHERE category = 'Rentals' AND state IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
