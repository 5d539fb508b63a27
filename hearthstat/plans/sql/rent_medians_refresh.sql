SELECT metro, year(date)::INTEGER AS year, median(value) AS median_rent, count(*) AS n_values,
       count(*) FILTER (status IN ('inserted', 'updated')) AS n_delivered
FROM observation_upsert
JOIN region_enrich USING (region_id)
JOIN indicators USING (indicator_id)
WHERE category = 'Rentals' AND metro IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
