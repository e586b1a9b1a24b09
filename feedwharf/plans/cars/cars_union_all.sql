SELECT * FROM cars UNION ALL SELECT * FROM more_cars
