WITH file_cells AS (
    SELECT file_name,
           unnest(['indicator_id', 'region_id', 'date', 'value']) AS column_name,
           unnest(cells) AS cell
    FROM split_price_lines
    WHERE NOT skipped AND len(cells) = 4
), shapes AS (
    SELECT *,
           regexp_full_match(cell, '[+-]?[0-9]+') AS whole,
           regexp_full_match(cell, 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AS number,
           regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001' AS iso
    FROM file_cells
)
SELECT file_name, column_name,
       CASE count(cell)
            WHEN 0 THEN 'string'
            WHEN count(try_cast(cell AS INTEGER)) FILTER (whole) THEN 'int'
            WHEN count(try_cast(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
            WHEN count(*) FILTER (number) THEN 'double'
            WHEN count(try_cast(cell AS DATE)) FILTER (iso) THEN 'date'
            ELSE 'string'
       END AS inferred_type,
       count(*) AS n_records,
       count(*) - count(cell) AS n_null
FROM shapes
GROUP BY file_name, column_name
