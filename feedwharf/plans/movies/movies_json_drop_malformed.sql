SELECT movie.*
FROM (
    -- include sources/parsed_movie_lines.sql
)
WHERE is_sound
