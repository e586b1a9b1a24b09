SELECT line_id, file_name, car.*
FROM (
    -- include sources/parsed_car_lines.sql
)
WHERE is_sound
