SELECT region_id, token_no, token,
       regexp_matches(token, '[0-9]{5}') AS has_zip,
       token IN (SELECT term FROM place_vocabulary WHERE kind = 'state') AS is_state,
       contains(lower(token), 'county') AS is_county,
       token IN (SELECT term FROM place_vocabulary WHERE kind = 'city') AS is_city,
       token IN (SELECT term FROM place_vocabulary WHERE kind = 'metro') AS is_metro
FROM descriptor_tokens
