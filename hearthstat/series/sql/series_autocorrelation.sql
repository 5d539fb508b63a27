WITH centred AS (
    SELECT indicator_id, region_id, t, level - avg(level) OVER series AS d,
           var_pop(level) OVER series * count(*) OVER series AS squares
    FROM monthly_grid
    WHERE last_t - first_t >= 23
    WINDOW series AS (PARTITION BY indicator_id, region_id)
    QUALIFY max(level) OVER series - min(level) OVER series > 1e-9 * max(abs(level)) OVER series
)
SELECT a.indicator_id, a.region_id, lag_months::INTEGER AS lag_months,
       sum(a.d * b.d) / any_value(a.squares) AS autocorrelation, count(*)::INTEGER AS n_pairs
FROM (SELECT *, unnest(generate_series(1, 12)) AS lag_months FROM centred) a
JOIN centred b
  ON b.indicator_id = a.indicator_id AND b.region_id = a.region_id AND b.t = a.t + lag_months
GROUP BY ALL
