SELECT movie.*, line_id, landed_at
FROM (
    -- include sources/parsed_movie_lines.sql
)
WHERE is_sound AND movie.title IS NOT NULL AND movie.release_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY movie.title, movie.release_date ORDER BY landed_at DESC, line_id DESC
) = 1
