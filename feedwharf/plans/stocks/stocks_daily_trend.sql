WITH days AS (
    SELECT symbol, date, avg(price::DOUBLE) AS day_price
    FROM (SELECT DISTINCT * FROM stocks WHERE symbol IS NOT NULL AND date IS NOT NULL AND price > 0)
    GROUP BY ALL
)
SELECT
    *,
    lag(date) OVER by_day AS previous_date,
    day_price / lag(day_price) OVER by_day AS price_ratio,
    avg(day_price) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING) AS mean_30d
FROM days
WINDOW by_day AS (PARTITION BY symbol ORDER BY date)
