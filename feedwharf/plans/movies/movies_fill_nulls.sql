SELECT * REPLACE (
    coalesce(us_gross, 0) AS us_gross,
    coalesce(worldwide_gross, 0) AS worldwide_gross,
    coalesce(us_dvd_sales, 0) AS us_dvd_sales,
    coalesce(major_genre, 'Unknown') AS major_genre
)
FROM movies
