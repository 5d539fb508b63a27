WITH lines AS (
    SELECT state,
           if(min(density) < max(density), regr_slope(value, density), NULL) AS slope,
           if(slope IS NULL, avg(value), regr_intercept(value, density)) AS intercept
    FROM rent_model_input
    GROUP BY state
)
SELECT state, count(*) AS n_rows, count(DISTINCT region_id) AS n_regions, slope, intercept,
       sqrt(avg(pow(value - intercept - coalesce(slope, 0) * density, 2))) AS rmse
FROM rent_model_input
JOIN lines USING (state)
GROUP BY ALL
