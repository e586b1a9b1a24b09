WITH misfits AS (
    SELECT line_id, file_name, symbol, cells
    FROM (
        -- include sources/parsed_stock_lines.sql
    )
    WHERE is_record AND NOT is_sound AND len(cells) = 3
),
dates AS (
    SELECT line_id, (
        -- include functions/parsed_date.sql
    ) AS date
    FROM (
        SELECT line_id, cells[2] AS text, unnest(['MMM d yyyy', 'yyyy-MM-dd']) AS pattern
        FROM misfits
    )
),
prices AS (
    SELECT line_id, cells[3] AS text, (
        -- include functions/plain_numeral.sql
    )::FLOAT AS price
    FROM misfits
)
SELECT line_id, file_name, symbol, date, price
FROM misfits JOIN dates USING (line_id) JOIN prices USING (line_id)
WHERE symbol IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL
