WITH declared(column_name, ordinal, data_type) AS (
    VALUES
        ('title', 1, 'string'), ('us_gross', 2, 'bigint'),
        ('worldwide_gross', 3, 'bigint'), ('us_dvd_sales', 4, 'bigint'),
        ('production_budget', 5, 'bigint'), ('release_date', 6, 'date'),
        ('mpaa_rating', 7, 'string'), ('running_time_min', 8, 'int'),
        ('distributor', 9, 'string'), ('source', 10, 'string'),
        ('major_genre', 11, 'string'), ('creative_type', 12, 'string'),
        ('director', 13, 'string'), ('rotten_tomatoes_rating', 14, 'int'),
        ('imdb_rating', 15, 'float'), ('imdb_votes', 16, 'int')
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM movies) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT
    column_name,
    ordinal,
    data_type,
    (SELECT count(*) FROM movies) AS n_rows,
    (SELECT count(*) FROM movies) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CAST(max(length(cell)) FILTER (data_type = 'string') AS INTEGER) AS max_length
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal, data_type
