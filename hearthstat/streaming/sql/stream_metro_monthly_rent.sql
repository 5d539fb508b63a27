SELECT metro, date_trunc('month', date)::DATE AS month, count(*) AS n_values,
       avg(value) AS mean_rent, min(value) AS min_rent, max(value) AS max_rent
FROM (SELECT DISTINCT * FROM usable_deliveries)
JOIN region_enrich USING (region_id)
JOIN indicators USING (indicator_id)
WHERE category = 'Rentals' AND metro IS NOT NULL
GROUP BY ALL
