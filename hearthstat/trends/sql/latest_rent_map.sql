SELECT m.indicator_id, m.region_id, zip_code, lat, lng, m.month,
       m.level AS rent, b.level AS rent_year_before,
       100 * (m.level - b.level) / nullif(b.level, 0) AS pct_change
FROM monthly_levels m
JOIN indicators i ON i.indicator_id = m.indicator_id AND category = 'Rentals'
JOIN zip_level_regions r ON r.region_id = m.region_id
LEFT JOIN zip_geo ON zip = zip_code::BIGINT
LEFT JOIN monthly_levels b
       ON b.indicator_id = m.indicator_id AND b.region_id = m.region_id AND b.t = m.t - 12
QUALIFY m.t = max(m.t) OVER (PARTITION BY m.indicator_id, m.region_id)
