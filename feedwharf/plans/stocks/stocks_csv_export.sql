SELECT nullif(symbol, '') AS symbol, strftime(date, '%b %-d %Y') AS date_text, price FROM stocks
