WITH newest AS (
    SELECT *,
           min(extract_date) OVER (PARTITION BY region_id) AS first_seen,
           max(extract_date) OVER (PARTITION BY region_id) AS last_seen,
           extract_date = max(extract_date) OVER () AS active,
           [regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
            FOR piece IN string_split(coalesce(region, ''), ';')] AS tokens
    FROM region_extract_ingest
    QUALIFY extract_date = last_seen AND region_type = 'zip'
)
SELECT region_id,
       nullif(regexp_extract(region, '[0-9]{5}'), '') AS zip_code,
       arg_min(token, token_no) FILTER (kind = 'state') AS state,
       arg_min(token, token_no) FILTER (contains(lower(token), 'county')) AS county,
       arg_min(token, token_no) FILTER (kind = 'city') AS city,
       arg_min(token, token_no) FILTER (kind = 'metro') AS metro,
       first_seen, last_seen, active
FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM newest)
LEFT JOIN place_vocabulary ON term = token
GROUP BY ALL
