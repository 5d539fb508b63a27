-- The snapshot only turns empty and NA descriptors into nulls, which parse to the same places.
WITH rivals AS (
    SELECT indicator_id, region_id, date, value, NULL AS delivered_at FROM price_csv_ingest
    UNION ALL
    SELECT indicator_id, region_id, date, value, delivered_at FROM observation_updates
), merged AS (
    SELECT indicator_id, region_id, date, max(value) FILTER (isfinite(value)) AS value
    FROM (
        SELECT * FROM rivals
        QUALIFY delivered_at IS NOT DISTINCT FROM
            max(delivered_at) OVER (PARTITION BY indicator_id, region_id, date)
    )
    GROUP BY ALL
)
SELECT metro, year(date)::INTEGER AS year, median(value) AS median_rent, count(*) AS n_values,
       count(DISTINCT region_id) AS n_regions
FROM merged
JOIN region_enrich USING (region_id)
JOIN indicators USING (indicator_id)
WHERE category = 'Rentals' AND metro IS NOT NULL AND value IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
