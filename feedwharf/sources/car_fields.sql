-- The declared car fields, as json_records.sql takes them.
FROM (
    VALUES
        ('Name', 'string'), ('Miles_per_Gallon', 'fraction'), ('Cylinders', 'bigint'),
        ('Displacement', 'fraction'), ('Horsepower', 'bigint'), ('Weight_in_lbs', 'bigint'),
        ('Acceleration', 'fraction'), ('Year', 'yyyy-MM-dd'), ('Origin', 'string')
) AS fields(name, type)
