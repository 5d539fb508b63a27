SELECT geo_level, in_state, place, count(*) AS n_values, count(DISTINCT region_id) AS n_regions,
       avg(value) AS mean_rent, median(value) AS median_rent
FROM (
    SELECT unnest(['state', 'metro', 'county', 'city', 'zip_code']) AS geo_level,
           unnest([NULL, NULL, state, state, NULL]) AS in_state,
           unnest([state, metro, county, city, zip_code]) AS place,
           region_id, value
    FROM panel_values
    WHERE category = 'Rentals'
)
WHERE place IS NOT NULL
GROUP BY ALL
