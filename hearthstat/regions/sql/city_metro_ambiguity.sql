SELECT p.region_id, p.zip_code, p.city,
       (SELECT arg_min(token, token_no) FROM region_tokens t
        WHERE t.region_id = p.region_id AND is_city AND token <> p.city) AS other_city,
       g.city AS lookup_city,
       p.city = g.city AS confirmed
FROM region_parse p
LEFT JOIN zip_geo g ON g.zip = p.zip_code::BIGINT
WHERE p.city IN (SELECT metros FROM metro_names)
