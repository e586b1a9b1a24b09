WITH raw_lines AS (FROM car_lines),
objects AS (
    -- include sources/json_lines.sql
)
SELECT
    name AS field_name,
    CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS ordinal,
    CASE
        WHEN bool_and(kind = 'null') THEN 'string'
        WHEN bool_and(kind IN ('null', 'integer')) THEN 'bigint'
        WHEN bool_and(kind IN ('null', 'integer', 'number')) THEN 'double'
        WHEN bool_and(kind IN ('null', 'boolean')) THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    true AS nullable
FROM (SELECT unnest(fields, recursive := true) FROM objects)
GROUP BY name
