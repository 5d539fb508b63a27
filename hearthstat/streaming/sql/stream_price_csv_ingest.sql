SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (c.line IS NULL) AS n_skipped,
       count(c.line) - count(reason) AS n_loaded,
       count(c.line) FILTER (reason IS NULL AND value IS NULL) AS n_null_values,
       count(reason) AS n_rejected
FROM price_lines
LEFT JOIN checked_price_lines c USING (file_name, line_no)
GROUP BY file_name
