WITH parsed AS (
    -- include sources/parsed_stock_lines.sql
)
SELECT
    symbol,
    date_trunc('month', date)::DATE AS quote_month,
    count(*) AS n_quotes,
    count(DISTINCT date) AS n_days,
    min(price) AS low_price,
    max(price) AS high_price,
    avg(price::DOUBLE) AS mean_price
FROM (FROM stocks UNION SELECT symbol, date, price FROM parsed WHERE is_complete)
WHERE symbol IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
