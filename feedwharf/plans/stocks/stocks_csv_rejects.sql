SELECT line_id, file_name, line_no, line, CASE
    WHEN len(cells) <> 3 THEN 'field_count'
    WHEN symbol IS NULL THEN 'missing_symbol'
    WHEN cells[2] IS NULL THEN 'missing_date'
    WHEN date IS NULL THEN 'bad_date'
    WHEN cells[3] IS NULL THEN 'missing_price'
    ELSE 'bad_price'
END AS reason
FROM (
    -- include sources/parsed_stock_lines.sql
)
WHERE is_record AND NOT is_complete
