SELECT name, acceleration, origin, miles_per_gallon, displacement FROM cars
