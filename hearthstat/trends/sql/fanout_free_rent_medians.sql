SELECT *
FROM median_rent_by_metro_year
JOIN (
    SELECT metro, year(date)::INTEGER AS year,
           median(value) AS median_rent_once, count(*) AS n_values_once
    FROM observations
    JOIN (SELECT DISTINCT * FROM region_enrich) USING (region_id)
    JOIN indicators USING (indicator_id)
    WHERE category = 'Rentals' AND isfinite(value)
    GROUP BY ALL
) USING (metro, year)
