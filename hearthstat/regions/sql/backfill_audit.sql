SELECT field,
       count(region_id) - count(parsed) AS null_before,
       count(region_id) - count(final) AS null_after,
       count(final) - count(parsed) AS n_filled,
       count(*) FILTER (final = lookup) AS equal_after,
       count(*) FILTER (final <> lookup) AS different_after,
       count(lookup) AS lookup_present
FROM (SELECT *, coalesce(parsed, lookup) AS final FROM field_pairs)
GROUP BY field
