SELECT * REPLACE (year::VARCHAR AS year)
FROM (
    -- include plans/cars/cars_json_strict_load.sql
)
