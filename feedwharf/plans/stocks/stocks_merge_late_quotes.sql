WITH winners AS (
    SELECT symbol, date, price, line_id
    FROM (
        -- include sources/parsed_stock_lines.sql
    )
    WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM stocks ANTI JOIN winners USING (symbol, date)
