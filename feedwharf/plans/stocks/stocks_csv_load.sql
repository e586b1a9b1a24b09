SELECT symbol, date, price
FROM (
    -- include sources/parsed_stock_lines.sql
)
WHERE is_record
