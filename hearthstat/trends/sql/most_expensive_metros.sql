SELECT *, count(*) OVER (PARTITION BY metro) AS years_in_top
FROM (
    SELECT year, metro, median_rent, n_values,
           rank() OVER (PARTITION BY year ORDER BY median_rent DESC)::INTEGER AS rent_rank
    FROM median_rent_by_metro_year
    QUALIFY rent_rank <= 10
)
