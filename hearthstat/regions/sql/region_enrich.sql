SELECT region_id, zip_code,
       coalesce(state, state_id) AS state,
       coalesce(county, county_name) AS county,
       coalesce(city, lookup_city) AS city,
       coalesce(metro, lookup_metro) AS metro,
       population, density
FROM paired_regions
