SELECT car.*
FROM (
    -- include sources/parsed_car_lines.sql
)
WHERE is_record AND in_clean_file
