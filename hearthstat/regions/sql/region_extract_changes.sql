WITH steps AS (
    SELECT extract_date AS later, lag(extract_date) OVER (ORDER BY extract_date) AS earlier
    FROM (SELECT DISTINCT extract_date FROM region_extract_ingest)
    QUALIFY earlier IS NOT NULL
), old_rows AS (
    SELECT * FROM steps JOIN region_extract_ingest ON extract_date = earlier
), new_rows AS (
    SELECT * FROM steps JOIN region_extract_ingest ON extract_date = later
)
SELECT later AS extract_date, region_id,
       CASE WHEN o.extract_date IS NULL THEN 'added'
            WHEN n.extract_date IS NULL THEN 'removed'
            ELSE 'changed'
       END AS change,
       o.region_type AS old_type, o.region AS old_region,
       n.region_type AS new_type, n.region AS new_region
FROM old_rows o
FULL JOIN new_rows n USING (later, region_id)
WHERE change <> 'changed'
   OR o.region_type IS DISTINCT FROM n.region_type
   OR o.region IS DISTINCT FROM n.region
