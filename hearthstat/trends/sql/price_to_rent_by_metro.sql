SELECT metro, year, median_home_value, median_rent, n_home_values, n_values AS n_rents,
       if(median_rent > 0, median_home_value / (12 * median_rent), NULL) AS price_to_rent
FROM median_rent_by_metro_year
JOIN (
    SELECT metro, year, median(value) AS median_home_value, count(*) AS n_home_values
    FROM panel_values
    WHERE category = 'Home values'
    GROUP BY ALL
) USING (metro, year)
