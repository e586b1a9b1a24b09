WITH parsed AS (
    -- include sources/parsed_car_lines.sql
)
SELECT *, weight_in_lbs / 2.2::DOUBLE AS weight_in_kg, count(*) AS n_copies
FROM (FROM cars UNION ALL FROM more_cars UNION ALL SELECT car.* FROM parsed WHERE is_sound)
GROUP BY ALL
