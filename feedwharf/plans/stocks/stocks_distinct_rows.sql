SELECT DISTINCT * FROM stocks
