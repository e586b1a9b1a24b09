SELECT * FROM cars WHERE origin = 'Europe'
