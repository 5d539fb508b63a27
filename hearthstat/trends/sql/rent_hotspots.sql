-- Compares all pairs of expensive ZIP codes, which only small tables allow.
WITH RECURSIVE expensive AS (
    SELECT zip_code, radians(lat) AS phi, radians(lng) AS theta, median(value) AS median_rent
    FROM panel_values
    JOIN zip_geo ON zip = zip_code::BIGINT
    WHERE category = 'Rentals' AND isfinite(lat) AND isfinite(lng)
    GROUP BY zip_code, lat, lng
    QUALIFY median_rent >= median(median_rent) OVER ()
), near AS (
    SELECT a.zip_code, b.zip_code AS neighbour,
           count(*) OVER (PARTITION BY a.zip_code) >= 4 AS is_core
    FROM expensive a, expensive b
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin((a.phi - b.phi) / 2), 2)
        + cos(a.phi) * cos(b.phi) * pow(sin((a.theta - b.theta) / 2), 2)))) <= 50
), reached AS (
    SELECT zip_code, zip_code AS origin FROM near WHERE is_core
    UNION
    SELECT neighbour, origin FROM reached JOIN near USING (zip_code) WHERE is_core
)
SELECT zip_code, median_rent, n_neighbours,
       if(n_neighbours >= 4, 'core', if(hotspot IS NULL, 'isolated', 'border')) AS role, hotspot
FROM expensive
JOIN (SELECT zip_code, count(*) AS n_neighbours FROM near GROUP BY ALL) USING (zip_code)
LEFT JOIN (SELECT zip_code, min(origin) AS hotspot FROM reached GROUP BY ALL) USING (zip_code)
