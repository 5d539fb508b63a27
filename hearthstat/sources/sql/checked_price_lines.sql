-- Each line that is not skipped, with its typed fields and the first reason to refuse it.
WITH typed AS (
    SELECT *,
           cells[1] AS indicator_id,
           if(regexp_full_match(cells[2], '[+-]?[0-9]+'), try_cast(cells[2] AS BIGINT), NULL)
               AS region_id,
           if(regexp_full_match(cells[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cells[3] >= '0001',
              try_cast(cells[3] AS DATE), NULL) AS date,
           if(regexp_full_match(cells[4], 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
              try_cast(cells[4] AS DOUBLE), NULL) AS value
    FROM split_price_lines
    WHERE NOT skipped
)
SELECT *,
       CASE WHEN cells IS NULL THEN 'bad_quotes'
            WHEN len(cells) <> 4 THEN 'field_count'
            WHEN cells[2] IS NOT NULL AND region_id IS NULL THEN 'bad_region_id'
            WHEN cells[3] IS NOT NULL AND date IS NULL THEN 'bad_date'
            WHEN cells[4] IS NOT NULL AND value IS NULL THEN 'bad_value'
       END AS reason
FROM typed
