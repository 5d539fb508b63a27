-- Each field's parsed and lookup values. With no regions, a field has one row without a region_id.
SELECT field, region_id, parsed, lookup
FROM (VALUES ('state'), ('county'), ('city'), ('metro')) fields(field)
LEFT JOIN (
    SELECT region_id,
           unnest(['state', 'county', 'city', 'metro']) AS field,
           unnest([state, county, city, metro]) AS parsed,
           unnest([state_id, county_name, lookup_city, lookup_metro]) AS lookup
    FROM paired_regions
) USING (field)
