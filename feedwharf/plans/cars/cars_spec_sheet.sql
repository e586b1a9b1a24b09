SELECT
    name, miles_per_gallon, horsepower,
    weight_in_lbs AS "Weight in pounds",
    acceleration, year, origin,
    weight_in_lbs / 2.2::DOUBLE AS "Weight in kg"
FROM cars
