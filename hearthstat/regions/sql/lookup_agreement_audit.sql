SELECT field,
       count(region_id) AS n_rows,
       count(region_id) FILTER (parsed = lookup) AS n_equal,
       count(region_id) FILTER (parsed <> lookup) AS n_different,
       count(region_id) - count(parsed) AS n_parsed_null,
       count(region_id) - count(lookup) AS n_lookup_null
FROM field_pairs
GROUP BY field
