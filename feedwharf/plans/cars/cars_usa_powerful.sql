SELECT origin, horsepower FROM cars WHERE origin = 'USA' AND horsepower > 150
