SELECT file_name, line_no, indicator_id, region_id, date, value
FROM checked_price_lines
WHERE reason IS NULL
