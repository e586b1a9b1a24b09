-- The rows of raw_lines with is_record, is_sound, misfit_names and a map of their fitting values.
-- declared(name, type) lists the fields; the type of a date is its pattern.
WITH objects AS (
    -- include sources/json_lines.sql
),
cells AS (
    SELECT *, type AS pattern
    FROM (SELECT line_id, unnest(fields, recursive := true) FROM objects)
    JOIN declared USING (name)
    WHERE kind <> 'null'
),
checked AS (
    SELECT line_id, name, CASE type
        WHEN 'string' THEN text
        WHEN 'bigint' THEN if(kind = 'integer', try_cast(text AS BIGINT)::VARCHAR, NULL)
        WHEN 'int' THEN if(kind = 'integer', try_cast(text AS INTEGER)::VARCHAR, NULL)
        WHEN 'fraction' THEN if(kind IN ('integer', 'number'), text, NULL)
        ELSE (
            -- include functions/parsed_date.sql
        )::VARCHAR
    END AS fitting
    FROM cells
),
gathered AS (
    SELECT
        line_id,
        map_from_entries(list((name, fitting))) AS field,
        list(name) FILTER (fitting IS NULL) AS misfit_names
    FROM checked
    GROUP BY line_id
)
SELECT
    line_id, file_name, line_no, landed_at, line, is_record,
    is_object AND misfit_names IS NULL AS is_sound,
    misfit_names,
    field
FROM objects LEFT JOIN gathered USING (line_id)
