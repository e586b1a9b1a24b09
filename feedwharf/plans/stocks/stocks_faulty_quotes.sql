SELECT *, CASE
    WHEN price <= 0 THEN 'not_positive'
    WHEN price > typical_price * 20 THEN 'too_high'
    WHEN price < typical_price / 20 THEN 'too_low'
END AS fault
FROM (
    SELECT
        *, quantile_disc(if(price > 0, price::DOUBLE, NULL), 0.5) OVER same_month AS typical_price
    FROM stocks
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    WINDOW same_month AS (PARTITION BY symbol, date_trunc('month', date))
)
WHERE fault IS NOT NULL
