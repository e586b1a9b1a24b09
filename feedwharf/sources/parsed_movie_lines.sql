-- The rows of movie_lines with is_record, is_sound, in_clean_file and the movie columns.
WITH raw_lines AS (FROM movie_lines),
declared AS (
    -- include sources/movie_fields.sql
)
SELECT
    * EXCLUDE (field),
    bool_and(line IS NOT NULL AND is_sound = is_record) OVER (PARTITION BY file_name) AS in_clean_file,
    (
        -- include sources/typed_movie.sql
    ) AS movie
FROM (
    -- include sources/json_records.sql
)
