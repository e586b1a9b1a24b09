WITH contents AS (
    SELECT 'cars' AS dataset, file_name, landed_at, line FROM car_lines
    UNION ALL SELECT 'movies', file_name, landed_at, line FROM movie_lines
    UNION ALL SELECT 'stocks', file_name, landed_at, line FROM stock_lines
    UNION ALL SELECT 'text', file_name, landed_at, body FROM text_files
),
delivered AS (
    SELECT dataset, file_name, max(landed_at) AS landed_at, bool_or(line IS NULL) AS has_gap
    FROM contents
    GROUP BY ALL
),
listed AS (SELECT dataset, file_name, min(due_date) AS due_date FROM expected_files GROUP BY ALL)
SELECT dataset, file_name, CASE
    WHEN delivered.file_name IS NULL THEN 'missing_file'
    WHEN listed.file_name IS NULL THEN 'unexpected'
    WHEN has_gap THEN 'error_loading'
    ELSE 'ok'
END AS status, due_date, landed_at
FROM delivered FULL JOIN listed USING (dataset, file_name)
