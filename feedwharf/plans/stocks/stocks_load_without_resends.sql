WITH resent AS (
    -- include plans/deliveries/redelivered_files.sql
)
SELECT symbol, date, price, file_name
FROM (
    -- include sources/parsed_stock_lines.sql
)
WHERE is_complete AND file_name NOT IN (SELECT file_name FROM resent WHERE dataset = 'stocks')
