SELECT *, if(level > expected, 'high', 'low') AS direction
FROM (
    SELECT indicator_id, region_id, month, level,
           median(level) OVER around AS expected, (count(*) OVER around)::INTEGER AS n_neighbours
    FROM monthly_levels
    WINDOW around AS (PARTITION BY indicator_id, region_id ORDER BY t
                      RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
)
WHERE n_neighbours >= 3 AND expected > 0 AND (level > 2 * expected OR level < expected / 2)
