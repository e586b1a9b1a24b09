WITH dates AS (
    SELECT 'cars' AS dataset, is_record, car.year AS date FROM (
        -- include sources/parsed_car_lines.sql
    )
    UNION ALL
    SELECT 'movies', is_record, movie.release_date FROM (
        -- include sources/parsed_movie_lines.sql
    )
    UNION ALL
    SELECT 'stocks', is_record, date FROM (
        -- include sources/parsed_stock_lines.sql
    )
),
registered(dataset, file_format, n_columns) AS (
    VALUES ('cars', 'json', 9), ('movies', 'json', 16), ('stocks', 'csv', 3)
)
SELECT
    dataset,
    file_format,
    n_columns,
    count(is_record) AS n_rows,
    count(date) AS n_dated,
    min(date) AS first_date,
    max(date) AS last_date
FROM registered LEFT JOIN (FROM dates WHERE is_record) USING (dataset)
GROUP BY ALL
