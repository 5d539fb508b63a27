WITH yearly AS (
    SELECT indicator_id, region_id, year(date)::INTEGER AS year, median(value) AS level
    FROM usable_observations
    JOIN indicators USING (indicator_id)
    WHERE category = 'Home values' AND value > 0
    GROUP BY ALL
), deepest AS (
    SELECT indicator_id, region_id, p.year AS peak_year, p.level AS peak_value,
           t.year AS trough_year, t.level AS trough_value
    FROM yearly p
    JOIN yearly t USING (indicator_id, region_id)
    WHERE p.year < t.year AND t.level < p.level
    QUALIFY row_number() OVER (
        PARTITION BY indicator_id, region_id ORDER BY t.level / p.level, t.year, p.year) = 1
)
SELECT *, 100 * (peak_value - trough_value) / peak_value AS fall_pct,
       (SELECT min(year) FROM yearly y
        WHERE y.indicator_id = d.indicator_id AND y.region_id = d.region_id
          AND year > trough_year AND level >= peak_value) AS recovery_year
FROM deepest d
