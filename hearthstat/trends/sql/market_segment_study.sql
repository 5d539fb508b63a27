WITH members AS (
    SELECT 'single_family' AS segment, * FROM panel_values
    WHERE indicator_id IN ('HV_DET', 'RN_DET')
    UNION ALL
    SELECT 'growth_states', * FROM panel_values
    WHERE category = 'Rentals' AND state IN ('CO', 'FL', 'TX', 'WA')
    UNION ALL
    SELECT 'largest_metro', * FROM panel_values
    WHERE metro = (
        SELECT metro FROM region_enrich WHERE metro IS NOT NULL
        GROUP BY metro ORDER BY count(DISTINCT region_id) DESC, metro LIMIT 1
    )
), compared AS (
    SELECT *, median(value) OVER (PARTITION BY segment, indicator_id, year) AS segment_median
    FROM members
    WHERE year IS NOT NULL
)
SELECT segment, indicator_id, year, zip_code, count(*) AS n_values, median(value) AS median_value,
       segment_median, if(segment_median > 0, median_value / segment_median, NULL) AS ratio
FROM compared
GROUP BY segment, indicator_id, year, zip_code, segment_median
