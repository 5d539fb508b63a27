SELECT metro, year, median(value) AS median_rent, count(*) AS n_values
FROM panel_values
WHERE category = 'Rentals' AND metro IS NOT NULL AND year IS NOT NULL
GROUP BY metro, year
