SELECT line_id, car.*, if(is_sound, NULL, line) AS corrupt_record
FROM (
    -- include sources/parsed_car_lines.sql
)
WHERE is_record
