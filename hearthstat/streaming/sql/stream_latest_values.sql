SELECT indicator_id, region_id, date, value, delivered_at::DATE AS delivered_on
FROM usable_deliveries
QUALIFY row_number() OVER (
    PARTITION BY indicator_id, region_id ORDER BY date DESC, delivered_at DESC, value DESC) = 1
