SELECT category, count(*) AS n_rows FROM price_panel GROUP BY category
