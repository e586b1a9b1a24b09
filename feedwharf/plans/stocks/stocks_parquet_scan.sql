SELECT * FROM stocks WHERE year(date) = 2022 AND price > 100
