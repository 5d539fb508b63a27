SELECT indicator_id, region_id, min(month) AS gap_start, max(month) AS gap_end,
       count(*)::INTEGER AS n_months
FROM (
    SELECT *, t - row_number() OVER (PARTITION BY indicator_id, region_id ORDER BY t) AS run
    FROM monthly_grid
    WHERE filled
)
GROUP BY indicator_id, region_id, run
