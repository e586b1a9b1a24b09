SELECT movie.*
FROM (
    -- include sources/parsed_movie_lines.sql
)
WHERE is_record AND in_clean_file AND lower(movie.major_genre) = 'comedy' AND movie.imdb_rating > 6
