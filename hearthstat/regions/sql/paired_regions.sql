SELECT p.*, g.state_id, g.county_name, g.city AS lookup_city, g.population, g.density,
       nullif(m.metro, '[not in a CBSA]') AS lookup_metro
FROM region_parse p
LEFT JOIN zip_geo g ON g.zip = p.zip_code::BIGINT
LEFT JOIN zip_metro m ON m.zip = p.zip_code::BIGINT
