SELECT *,
       median_pct_change - first(median_pct_change) OVER (
           ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS acceleration
FROM (
    SELECT year, count(*) AS n_metros, count(*) FILTER (abs_change > 0) AS n_rising,
           median(pct_change) AS median_pct_change
    FROM metro_rent_yearly_change
    WHERE pct_change IS NOT NULL
    GROUP BY year
)
