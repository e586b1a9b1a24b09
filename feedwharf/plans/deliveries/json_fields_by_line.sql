-- The lines of both JSON feeds with their dataset and the list of their fields.
WITH raw_lines AS (
    SELECT 'cars' AS dataset, * FROM car_lines UNION ALL SELECT 'movies', * FROM movie_lines
)
FROM (
    -- include sources/json_lines.sql
)
