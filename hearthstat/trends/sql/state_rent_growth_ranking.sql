WITH medians AS (
    SELECT state, year, count(*) AS n_values, median(value) AS median_rent
    FROM panel_values
    WHERE category = 'Rentals' AND state IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT state, arg_min(median_rent, year) AS base,
           100 * (arg_max(median_rent, year) - base) / nullif(base, 0) AS growth
    FROM medians
    GROUP BY state
)
SELECT m.state, m.year, m.n_values, m.median_rent,
       100 * (m.median_rent - b.median_rent) / nullif(b.median_rent, 0) AS pct_change,
       t.growth AS total_pct_growth,
       (SELECT 1 + count(*) FROM medians o
        WHERE o.year = m.year AND o.median_rent > m.median_rent)::INTEGER AS rent_rank,
       if(t.growth IS NULL, NULL,
          (SELECT 1 + count(*) FROM totals o WHERE o.growth > t.growth))::INTEGER AS growth_rank
FROM medians m
JOIN totals t ON t.state = m.state
LEFT JOIN medians b ON b.state = m.state AND b.year = m.year - 1
