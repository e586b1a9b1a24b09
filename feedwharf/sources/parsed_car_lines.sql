-- The rows of car_lines with is_record, is_sound, in_clean_file and the car columns.
WITH raw_lines AS (FROM car_lines),
declared AS (
    -- include sources/car_fields.sql
)
SELECT
    * EXCLUDE (field),
    bool_and(line IS NOT NULL AND is_sound = is_record) OVER (PARTITION BY file_name) AS in_clean_file,
    {
        name: field['Name'],
        miles_per_gallon: field['Miles_per_Gallon']::DOUBLE,
        cylinders: field['Cylinders']::BIGINT,
        displacement: field['Displacement']::DOUBLE,
        horsepower: field['Horsepower']::BIGINT,
        weight_in_lbs: field['Weight_in_lbs']::BIGINT,
        acceleration: field['Acceleration']::DOUBLE,
        year: field['Year']::DATE,
        origin: field['Origin']
    } AS car
FROM (
    -- include sources/json_records.sql
)
