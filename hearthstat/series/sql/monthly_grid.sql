-- Every month of every series, with the series' first and last month number.
WITH calendar AS (
    SELECT indicator_id, region_id, min(t) AS first_t, max(t) AS last_t,
           unnest(generate_series(min(t), max(t))) AS t
    FROM monthly_levels
    GROUP BY indicator_id, region_id
)
SELECT c.*, make_date(c.t // 12, c.t % 12 + 1, 1) AS month,
       a.t < c.t AS filled,
       if(filled, a.level + (b.level - a.level) * (c.t - a.t) / (b.t - a.t), a.level) AS level,
       if(filled, 0, a.n_values) AS n_values
FROM calendar c
ASOF JOIN monthly_levels a
       ON a.indicator_id = c.indicator_id AND a.region_id = c.region_id AND c.t >= a.t
ASOF JOIN monthly_levels b
       ON b.indicator_id = c.indicator_id AND b.region_id = c.region_id AND c.t <= b.t
