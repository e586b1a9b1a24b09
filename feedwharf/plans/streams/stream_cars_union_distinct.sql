SELECT * FROM cars UNION SELECT * FROM more_cars
