WITH raw_lines AS (FROM car_lines),
declared AS (
    SELECT name, if(name = 'Year', 'string', type) AS type FROM (
        -- include sources/car_fields.sql
    )
),
trials AS (
    SELECT
        *,
        field['Year'] AS text,
        unnest(['yyyy-MM-dd', 'dd-MM-yyyy', 'd-MMM-yy', 'dd MMM yy', 'MMM d yyyy']) AS pattern,
        unnest([1, 2, 3, 4, 5]) AS preference
    FROM (
        -- include sources/json_records.sql
    )
),
fitting AS (
    SELECT *, (
        -- include functions/parsed_date.sql
    ) AS day
    FROM trials
    QUALIFY bool_and(line IS NOT NULL AND is_sound = is_record AND (day IS NULL) = (text IS NULL))
        OVER (PARTITION BY file_name, pattern)
)
SELECT
    file_name,
    pattern AS date_pattern,
    field['Name'] AS name,
    field['Miles_per_Gallon']::DOUBLE AS miles_per_gallon,
    field['Cylinders']::BIGINT AS cylinders,
    field['Displacement']::DOUBLE AS displacement,
    field['Horsepower']::BIGINT AS horsepower,
    field['Weight_in_lbs']::BIGINT AS weight_in_lbs,
    field['Acceleration']::DOUBLE AS acceleration,
    day AS year,
    field['Origin'] AS origin
FROM fitting
WHERE is_record
QUALIFY preference = min(preference) OVER (PARTITION BY file_name)
