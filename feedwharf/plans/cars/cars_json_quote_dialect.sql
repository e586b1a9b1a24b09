WITH raw_lines AS (FROM car_lines)
SELECT
    file_name,
    count(*) FILTER (is_standard) AS n_standard,
    count(*) FILTER (is_object AND NOT is_standard) AS n_single_quoted,
    count(*) FILTER (is_record AND NOT is_object) AS n_broken
FROM (
    -- include sources/json_lines.sql
)
GROUP BY file_name
