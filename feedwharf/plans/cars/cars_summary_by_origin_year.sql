SELECT
    origin,
    year(year)::INTEGER AS model_year,
    count(*) AS n_cars,
    count(*) FILTER (horsepower > 150) AS n_powerful,
    avg(weight_in_lbs) / 2.2 AS mean_weight_kg,
    avg(miles_per_gallon) AS mean_mpg
FROM (FROM cars UNION FROM more_cars)
GROUP BY ALL
