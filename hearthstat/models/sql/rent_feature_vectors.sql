WITH slots AS (
    SELECT feature, label, row_number() OVER (ORDER BY block, count(*) DESC, label) - 1 AS slot
    FROM rent_labels
    WHERE label IS NOT NULL
    GROUP BY block, feature, label
), entries AS (
    SELECT indicator_id, region_id, slot, 1::DOUBLE AS entry
    FROM rent_labels
    JOIN slots USING (feature, label)
    UNION
    SELECT indicator_id, region_id, (SELECT count(*) FROM slots) + unnest([0, 1]),
           unnest([population_scaled, density_scaled])
    FROM rent_model_input
    JOIN rent_numeric_features USING (region_id)
)
SELECT indicator_id, region_id, slot::INTEGER AS slot, entry,
       (SELECT count(*) + 2 FROM slots)::INTEGER AS width
FROM entries
WHERE entry <> 0
