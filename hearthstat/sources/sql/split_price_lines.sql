-- Each raw price line with its fields; they are null if a quoted field is not closed properly.
WITH records AS (
    SELECT *, if(ends_with(line, chr(13)), line[:-2], line) AS record FROM price_lines
), pieces AS (
    SELECT *,
           if(regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",][^,]*|))+'),
              regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1), NULL) AS raw
    FROM records
)
SELECT file_name, line_no, line,
       [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields,
       [if(f IN ('', 'NA'), NULL, f) FOR f IN fields] AS cells,
       record = '' OR coalesce(fields = ['indicator_id', 'region_id', 'date', 'value'], false)
           AS skipped
FROM pieces
