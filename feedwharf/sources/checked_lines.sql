-- The lines of all three feeds with dataset, is_record, is_sound and in_clean_file.
SELECT dataset, file_name, line_no, landed_at, line, is_record, is_sound, in_clean_file
FROM (
    SELECT 'cars' AS dataset, * FROM (
        -- include sources/parsed_car_lines.sql
    )
    UNION ALL BY NAME
    SELECT 'movies' AS dataset, * FROM (
        -- include sources/parsed_movie_lines.sql
    )
    UNION ALL BY NAME
    SELECT 'stocks' AS dataset, * FROM (
        -- include sources/parsed_stock_lines.sql
    )
)
