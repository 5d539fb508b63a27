SELECT region_id, region_type, token_no::INTEGER AS token_no,
       regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS token
FROM (
    SELECT region_id, region_type,
           unnest(string_split(region, ';')) AS piece,
           generate_subscripts(string_split(region, ';'), 1) AS token_no
    FROM regions
)
