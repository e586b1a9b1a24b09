WITH films AS (
    SELECT
        distributor,
        title,
        release_date,
        max(coalesce(us_gross, 0) + coalesce(worldwide_gross, 0) + coalesce(us_dvd_sales, 0)) AS total_profit
    FROM movies
    WHERE distributor IS NOT NULL AND imdb_rating > 6 AND lower(major_genre) = 'comedy'
    GROUP BY ALL
)
SELECT
    distributor,
    CAST(row_number() OVER (
        PARTITION BY distributor ORDER BY total_profit DESC, title, release_date
    ) AS INTEGER) AS place,
    title,
    release_date,
    total_profit
FROM films
QUALIFY place <= 3
