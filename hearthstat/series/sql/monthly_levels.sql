SELECT indicator_id, region_id, date_trunc('month', date)::DATE AS month,
       12 * year(date) + month(date) - 1 AS t, avg(value) AS level, count(*) AS n_values
FROM usable_observations
GROUP BY ALL
