SELECT m.metro, m.year, m.median_rent, p.median_rent AS previous_rent,
       m.median_rent - p.median_rent AS abs_change,
       100 * abs_change / nullif(previous_rent, 0) AS pct_change
FROM median_rent_by_metro_year m
LEFT JOIN median_rent_by_metro_year p ON p.metro = m.metro AND p.year = m.year - 1
