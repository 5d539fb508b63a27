SELECT file_name, line_no, line, reason
FROM checked_price_lines
WHERE reason IS NOT NULL
