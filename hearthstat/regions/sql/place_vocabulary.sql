SELECT kind, term, count(*) AS n_entries
FROM (
    SELECT 'city' AS kind, city AS term FROM cities
    UNION ALL SELECT 'city', city_alias FROM cities
    UNION ALL SELECT 'metro', metros FROM metro_names
    UNION ALL SELECT 'state', code FROM state_codes
)
WHERE term <> ''
GROUP BY kind, term
