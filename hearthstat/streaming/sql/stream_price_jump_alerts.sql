WITH bases AS (
    SELECT indicator_id, region_id, date AS base_date, value AS base_value
    FROM usable_observations
    QUALIFY row_number() OVER (
        PARTITION BY indicator_id, region_id ORDER BY date DESC, value DESC) = 1
)
SELECT DISTINCT indicator_id, region_id, date, value, base_date, base_value,
       value / base_value AS ratio
FROM usable_deliveries
JOIN bases USING (indicator_id, region_id)
WHERE date > base_date AND base_value > 0 AND value NOT BETWEEN base_value / 2 AND base_value * 2
