SELECT
    symbol,
    date,
    count(*) AS n_quotes,
    min(price) AS low_price,
    max(price) AS high_price,
    avg(price::DOUBLE) AS mean_price
FROM (
    -- include sources/parsed_stock_lines.sql
)
WHERE is_complete
GROUP BY ALL
