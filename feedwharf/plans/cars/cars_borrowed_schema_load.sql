SELECT * FROM more_cars
