WITH centred AS (
    SELECT *, avg(t) OVER same_month AS mean_t, avg(level) OVER same_month AS mean_level
    FROM monthly_grid
    JOIN indicators USING (indicator_id)
    WHERE category IN ('Rentals', 'Home values') AND last_t - first_t >= 23
    WINDOW same_month AS (PARTITION BY indicator_id, region_id, t % 12)
)
SELECT indicator_id, region_id, (t + 12 - last_t)::INTEGER AS horizon,
       (month + INTERVAL 1 YEAR)::DATE AS month,
       mean_level + (t + 12 - mean_t)
           * regr_slope(level - mean_level, t - mean_t) OVER (PARTITION BY indicator_id, region_id)
           AS forecast
FROM centred
QUALIFY horizon >= 1
