SELECT indicator_id, state, date_trunc('quarter', date)::DATE AS period,
       median(value) AS median_price, count(*) AS n_values
FROM panel_values
WHERE category = 'Home values' AND state IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
