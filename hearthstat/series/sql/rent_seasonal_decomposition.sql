WITH trended AS (
    SELECT *, t % 12 AS calendar_month,
           if(t BETWEEN first_t + 6 AND last_t - 6,
              (sum(level) OVER (months ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
               + sum(level) OVER (months ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 24,
              NULL) AS trend
    FROM monthly_grid
    JOIN indicators USING (indicator_id)
    WHERE category = 'Rentals' AND last_t - first_t >= 23
    WINDOW months AS (PARTITION BY indicator_id, region_id ORDER BY t)
), pattern AS (
    SELECT indicator_id, region_id, calendar_month,
           avg(level - trend) - avg(avg(level - trend)) OVER (PARTITION BY indicator_id, region_id)
               AS seasonal
    FROM trended
    GROUP BY indicator_id, region_id, calendar_month
)
SELECT indicator_id, region_id, month, level, trend, seasonal, level - seasonal AS adjusted
FROM trended
JOIN pattern USING (indicator_id, region_id, calendar_month)
