WITH rents AS (
    SELECT *, last_t - 12 AS origin
    FROM monthly_grid
    JOIN indicators USING (indicator_id)
    WHERE category = 'Rentals' AND last_t - first_t >= 35
), history AS (
    SELECT *, avg(t) OVER same_month AS mean_t, avg(level) OVER same_month AS mean_level
    FROM rents
    WHERE t <= origin
    WINDOW same_month AS (PARTITION BY indicator_id, region_id, t % 12)
), forecasts AS (
    SELECT indicator_id, region_id, t + 12 AS target,
           [arg_max(level, t) OVER series,
            level,
            mean_level + (t + 12 - mean_t) * regr_slope(level - mean_level, t - mean_t) OVER series
           ] AS guesses
    FROM history
    WINDOW series AS (PARTITION BY indicator_id, region_id)
    QUALIFY target > origin AND NOT arg_max(filled, t) OVER series
), errors AS (
    SELECT indicator_id, (t - origin)::INTEGER AS horizon,
           unnest(['last_value', 'last_year', 'trend_season']) AS method,
           unnest(guesses) - level AS miss
    FROM forecasts
    JOIN rents USING (indicator_id, region_id)
    WHERE t = target AND NOT filled
)
SELECT indicator_id, method, horizon, count(*) AS n_forecasts,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
GROUP BY ALL
