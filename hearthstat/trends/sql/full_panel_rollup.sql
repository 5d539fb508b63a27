SELECT indicator_id, year,
       CASE grouping(state, metro) WHEN 0 THEN 'metro' WHEN 1 THEN 'state' ELSE 'nation' END
           AS geo_level,
       state, metro, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, median(value) AS median_value
FROM panel_values
WHERE year IS NOT NULL
GROUP BY indicator_id, year, ROLLUP (state, metro)
