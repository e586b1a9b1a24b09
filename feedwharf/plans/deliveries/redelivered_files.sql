WITH files AS (
    SELECT dataset, file_name, list(line ORDER BY line_no) AS content, min(landed_at) AS landed_at
    FROM (
        SELECT 'cars' AS dataset, * FROM car_lines
        UNION ALL SELECT 'movies', * FROM movie_lines
        UNION ALL SELECT 'stocks', * FROM stock_lines
    )
    GROUP BY ALL
    HAVING count(line) = count(*)
)
SELECT
    dataset,
    file_name,
    first(file_name) OVER (PARTITION BY dataset, content ORDER BY landed_at, file_name) AS original_file,
    len(content) AS n_lines
FROM files
QUALIFY file_name <> original_file
