WITH raw_lines AS (
    SELECT line_id, file_name, line
    FROM (
        -- include sources/parsed_movie_lines.sql
    )
    WHERE misfit_names IS NOT NULL
),
cells AS (
    SELECT line_id, file_name, unnest(fields, recursive := true)
    FROM (
        -- include sources/json_lines.sql
    )
),
trials AS (
    SELECT *, unnest(['d-MMM-yy', 'dd MMM yy', 'yyyy-MM-dd']) AS pattern, (
        -- include functions/plain_numeral.sql
    ) AS numeral
    FROM cells JOIN (
        -- include sources/movie_fields.sql
    ) USING (name)
    WHERE kind <> 'null'
),
readings AS (
    SELECT line_id, file_name, name, max(CASE
        WHEN type = 'string' THEN text
        WHEN type = 'fraction' THEN numeral
        WHEN name = 'Release_Date' THEN (
            -- include functions/parsed_date.sql
        )::VARCHAR
        WHEN regexp_matches(numeral, '[.eE]') THEN NULL
        WHEN type = 'bigint' THEN try_cast(numeral AS BIGINT)::VARCHAR
        ELSE try_cast(numeral AS INTEGER)::VARCHAR
    END) AS fitting
    FROM trials
    GROUP BY ALL
),
salvaged AS (
    SELECT line_id, file_name, map_from_entries(list((name, fitting))) AS field, (
        -- include sources/typed_movie.sql
    ) AS movie
    FROM readings
    GROUP BY line_id, file_name
    HAVING count(fitting) = count(*)
)
SELECT line_id, file_name, movie.* FROM salvaged
