WITH profits AS (
    SELECT
        title,
        release_date,
        coalesce(us_gross, 0) + coalesce(worldwide_gross, 0) + coalesce(us_dvd_sales, 0) AS total_profit
    FROM movies
)
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, title, release_date) AS INTEGER) AS place, *
FROM profits
QUALIFY place <= 100
