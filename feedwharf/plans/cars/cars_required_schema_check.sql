WITH counted AS (
    SELECT count(*) AS n_rows, unnest([
        ('name', count(name), 0),
        ('miles_per_gallon', count(miles_per_gallon),
            count(*) FILTER (try_cast(miles_per_gallon AS INTEGER) IS DISTINCT FROM miles_per_gallon)),
        ('cylinders', count(cylinders),
            count(*) FILTER (try_cast(cylinders AS INTEGER) IS DISTINCT FROM cylinders)),
        ('displacement', count(displacement),
            count(*) FILTER (try_cast(displacement AS INTEGER) IS DISTINCT FROM displacement)),
        ('horsepower', count(horsepower),
            count(*) FILTER (try_cast(horsepower AS INTEGER) IS DISTINCT FROM horsepower)),
        ('weight_in_lbs', count(weight_in_lbs),
            count(*) FILTER (try_cast(weight_in_lbs AS INTEGER) IS DISTINCT FROM weight_in_lbs)),
        ('acceleration', count(acceleration), 0),
        ('year', count(year), 0),
        ('origin', count(origin), 0)
    ]) AS tally
    FROM cars
)
SELECT
    tally[1] AS column_name,
    n_rows - tally[2] AS n_null,
    tally[3] AS n_lossy,
    tally[2] - tally[3] AS n_valid,
    n_valid = n_rows AS passes
FROM counted
