SELECT
    movie.*,
    line_id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    landed_at AS valid_from,
    lead(landed_at) OVER in_order AS valid_to
FROM (
    SELECT movie, line_id, landed_at
    FROM (
        -- include sources/parsed_movie_lines.sql
    )
    WHERE is_sound AND movie.title IS NOT NULL AND movie.release_date IS NOT NULL
    QUALIFY movie IS DISTINCT FROM lag(movie) OVER (
        PARTITION BY movie.title, movie.release_date ORDER BY landed_at, line_id
    )
)
WINDOW in_order AS (PARTITION BY movie.title, movie.release_date ORDER BY landed_at, line_id)
