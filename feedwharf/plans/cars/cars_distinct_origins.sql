SELECT DISTINCT origin FROM cars
