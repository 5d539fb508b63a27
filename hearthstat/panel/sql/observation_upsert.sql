WITH stored AS (
    SELECT indicator_id, region_id, date, max(value) FILTER (isfinite(value)) AS value
    FROM observations
    GROUP BY ALL
), delivered AS (
    SELECT indicator_id, region_id, date, max(value) FILTER (isfinite(value)) AS value
    FROM (
        SELECT * FROM observation_updates
        QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY indicator_id, region_id, date)
    )
    GROUP BY ALL
)
SELECT indicator_id, region_id, date,
       if(d.date IS NULL, s.value, d.value) AS value,
       if(d.date IS NULL, 'kept', if(s.date IS NULL, 'inserted', 'updated')) AS status
FROM stored s
FULL JOIN delivered d USING (indicator_id, region_id, date)
WHERE indicator_id IS NOT NULL AND region_id IS NOT NULL AND date IS NOT NULL
