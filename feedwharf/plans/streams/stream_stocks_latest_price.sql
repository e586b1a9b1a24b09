SELECT symbol, date, price, landed_at, line_id
FROM (
    -- include sources/parsed_stock_lines.sql
)
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, landed_at DESC, line_id DESC) = 1
