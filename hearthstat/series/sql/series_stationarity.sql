WITH pairs AS (
    SELECT indicator_id, region_id, level AS x,
           lead(level) OVER (PARTITION BY indicator_id, region_id ORDER BY t) - level AS y
    FROM monthly_grid
    WHERE last_t - first_t >= 23
    QUALIFY y IS NOT NULL
), fits AS (
    SELECT indicator_id, region_id, (count(*) + 1)::INTEGER AS n_months,
           if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           regr_intercept(y, x) AS intercept, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
    FROM pairs
    GROUP BY ALL
), errors AS (
    SELECT indicator_id, region_id, n_months, slope, sxx, syy,
           sum(pow(y - intercept - slope * x, 2)) AS sse, sum(pow(1e-14 * x, 2)) AS float_noise
    FROM fits
    JOIN pairs USING (indicator_id, region_id)
    GROUP BY ALL
)
SELECT indicator_id, region_id, n_months, slope,
       if(sse > 1e-14 * syy + float_noise, slope / sqrt(sse / (n_months - 3) / sxx), NULL)
           AS t_statistic,
       t_statistic < -2.86 AS stationary
FROM errors
