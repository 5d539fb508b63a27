-- The active rows of the refreshed region table are the parsed regions of the newest extract.
WITH metros AS (
    SELECT region_id, coalesce(r.metro, nullif(m.metro, '[not in a CBSA]')) AS metro
    FROM region_dimension_refresh r
    LEFT JOIN zip_metro m ON zip = zip_code::BIGINT
    WHERE active
)
SELECT metro, year(date)::INTEGER AS year, median(value) AS median_rent, count(*) AS n_values
FROM price_csv_ingest
JOIN metros USING (region_id)
JOIN indicators USING (indicator_id)
WHERE category = 'Rentals' AND isfinite(value) AND metro IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
