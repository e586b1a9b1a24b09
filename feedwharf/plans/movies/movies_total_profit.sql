SELECT
    movie.title,
    coalesce(movie.us_dvd_sales, 0) AS us_dvd_sales,
    coalesce(movie.worldwide_gross, 0) AS worldwide_gross,
    coalesce(movie.us_gross, 0) AS us_gross,
    us_dvd_sales + worldwide_gross + us_gross AS total_profit
FROM (
    -- include sources/parsed_movie_lines.sql
)
WHERE is_record AND in_clean_file
