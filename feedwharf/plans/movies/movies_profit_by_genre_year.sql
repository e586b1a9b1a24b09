SELECT
    major_genre,
    year(release_date)::INTEGER AS release_year,
    count(*) AS n_movies,
    sum(
        coalesce(us_gross, 0) + coalesce(worldwide_gross, 0) + coalesce(us_dvd_sales, 0)
    )::BIGINT AS total_profit,
    count(*) FILTER (us_gross IS NULL OR worldwide_gross IS NULL OR us_dvd_sales IS NULL) AS n_incomplete
FROM (SELECT DISTINCT * FROM movies)
GROUP BY ALL
