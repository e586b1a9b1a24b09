SELECT symbol, count(*) AS approx_rows
FROM stocks
WHERE symbol IS NOT NULL
GROUP BY symbol
HAVING 100 * count(*) >= (SELECT count(symbol) FROM stocks)
