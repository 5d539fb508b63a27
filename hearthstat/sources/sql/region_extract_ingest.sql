WITH landed AS (
    SELECT * FROM region_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY extract_date, page_no)
), readable AS (
    SELECT *, '(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)' AS field
    FROM landed
    WHERE regexp_full_match(
        body, 'region_id,region_type,region(\n' || field || '([,\n]' || field || ')*)?')
), page_records AS (
    SELECT *, regexp_extract_all(body, '\n(' || field || '(?:,' || field || ')*)', 1) AS records
    FROM readable
), records AS (
    SELECT extract_date, page_no,
           ',' || unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM page_records
), three_fields AS (
    SELECT *,
           [nullif(nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ''), 'NA')
            FOR f IN regexp_extract_all(record, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM records
    WHERE regexp_full_match(record, '(,("([^"]|"")*"|[^",][^,]*|)){3}')
)
SELECT extract_date, try_cast(cells[1] AS BIGINT) AS region_id,
       cells[2] AS region_type, cells[3] AS region
FROM three_fields
WHERE regexp_full_match(cells[1], '-?[0-9]+') AND region_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY extract_date, region_id ORDER BY page_no DESC, record_no DESC) = 1
