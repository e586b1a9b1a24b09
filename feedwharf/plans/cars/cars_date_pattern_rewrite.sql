SELECT car.*, strftime(car.year, '%d-%m-%Y') AS year_text
FROM (
    -- include sources/parsed_car_lines.sql
)
WHERE is_record AND in_clean_file
