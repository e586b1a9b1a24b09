SELECT
    line_id,
    movie.title,
    movie.release_date,
    movie.imdb_rating,
    coalesce(movie.us_gross, 0) + coalesce(movie.worldwide_gross, 0)
        + coalesce(movie.us_dvd_sales, 0) AS total_profit
FROM (
    -- include sources/parsed_movie_lines.sql
)
WHERE is_sound AND lower(movie.major_genre) = 'comedy' AND movie.imdb_rating > 6
