WITH parsed AS (
    -- include sources/parsed_car_lines.sql
),
objects AS (
    WITH raw_lines AS (FROM car_lines)
    FROM (
        -- include sources/json_lines.sql
    )
),
extras AS (
    SELECT
        line_id,
        max(text) FILTER (name = 'Body_Style') AS body_style,
        max(try_cast(text AS BIGINT)) FILTER (name = 'Doors' AND kind = 'integer') AS doors,
        max(text = 'true') FILTER (name = 'Turbo' AND kind = 'boolean') AS turbo
    FROM (SELECT line_id, unnest(fields, recursive := true) FROM objects)
    GROUP BY line_id
)
SELECT * FROM cars
UNION ALL BY NAME
SELECT car.*, body_style, doors, turbo FROM parsed LEFT JOIN extras USING (line_id) WHERE is_sound
