WITH raw_lines AS (FROM movie_lines),
texts AS (
    SELECT line_id, list_filter(fields, lambda field: field.name = 'Release_Date')[1].text AS text
    FROM (
        -- include sources/json_lines.sql
    )
    WHERE is_object
),
readings AS (
    SELECT *, (
        -- include functions/parsed_date.sql
    ) AS reading
    FROM (SELECT *, unnest(['d-MMM-yy', 'dd MMM yy', 'yyyy-MM-dd']) AS pattern FROM texts)
)
SELECT
    line_id,
    text AS date_text,
    max(pattern) FILTER (reading IS NOT NULL) AS date_pattern,
    max(reading) AS release_date
FROM readings
GROUP BY ALL
