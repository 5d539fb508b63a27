WITH imputed AS (
    SELECT region_id,
           coalesce(population, trunc(avg(population) OVER ())::INTEGER, 0) AS population_imputed,
           density AS density_imputed
    FROM rent_model_input
), deviations AS (
    SELECT nullif(stddev_samp(population_imputed), 0) AS of_population,
           nullif(stddev_samp(density_imputed), 0) AS of_density
    FROM imputed
)
SELECT DISTINCT imputed.*,
       coalesce(population_imputed / of_population, 0) AS population_scaled,
       coalesce(density_imputed / of_density, 0) AS density_scaled
FROM imputed, deviations
