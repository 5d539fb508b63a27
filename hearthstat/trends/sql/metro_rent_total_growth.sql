SELECT metro, min(year) AS first_year, max(year) AS last_year,
       arg_min(median_rent, year) AS first_rent, arg_max(median_rent, year) AS last_rent,
       last_rent - first_rent AS abs_growth,
       100 * abs_growth / nullif(first_rent, 0) AS pct_growth,
       count(*) AS n_years
FROM median_rent_by_metro_year
GROUP BY metro
