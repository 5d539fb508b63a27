SELECT *,
       first(county) OVER (PARTITION BY state, county_key ORDER BY n_regions DESC, county)
           AS preferred_county
FROM (
    SELECT state, county, count(DISTINCT region_id) AS n_regions,
           regexp_replace(lower(county), ' (county|parish|borough|municipio)$', '') AS county_key
    FROM region_enrich
    WHERE state IS NOT NULL AND county IS NOT NULL
    GROUP BY state, county
)
