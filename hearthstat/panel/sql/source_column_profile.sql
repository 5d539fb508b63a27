WITH profiles AS (
    SELECT 'observations' AS table_name, count(*) AS n_rows,
           unnest(['indicator_id', 'region_id', 'date', 'value']) AS column_name,
           unnest(['string', 'bigint', 'date', 'double']) AS data_type,
           unnest([count(indicator_id), count(region_id), count(date), count(value)]) AS n_filled,
           unnest([0, 0, 0, count(*) FILTER (isnan(value))]) AS n_nan,
           unnest([count(*) FILTER (indicator_id = ''), 0, 0, 0]) AS n_empty
    FROM observations
    UNION ALL
    SELECT 'indicators', count(*), unnest(['indicator_id', 'indicator', 'category']), 'string',
           unnest([count(indicator_id), count(indicator), count(category)]), 0,
           unnest([count(*) FILTER (indicator_id = ''), count(*) FILTER (indicator = ''),
                   count(*) FILTER (category = '')])
    FROM indicators
    UNION ALL
    SELECT 'regions', count(*), unnest(['region_id', 'region_type', 'region']),
           unnest(['bigint', 'string', 'string']),
           unnest([count(region_id), count(region_type), count(region)]), 0,
           unnest([0, count(*) FILTER (region_type = ''), count(*) FILTER (region = '')])
    FROM regions
)
SELECT table_name, column_name, data_type, n_rows, n_rows - n_filled AS n_null, n_nan, n_empty
FROM profiles
