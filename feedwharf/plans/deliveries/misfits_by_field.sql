WITH misfit_lines AS (
    SELECT 'cars' AS dataset, line_id, file_name, landed_at, misfit_names FROM (
        -- include sources/parsed_car_lines.sql
    )
    UNION ALL
    SELECT 'movies', line_id, file_name, landed_at, misfit_names FROM (
        -- include sources/parsed_movie_lines.sql
    )
    UNION ALL
    SELECT 'stocks', line_id, file_name, landed_at, [
        if(date IS NULL AND cells[2] IS NOT NULL, 'date', NULL),
        if(price IS NULL AND cells[3] IS NOT NULL, 'price', NULL)
    ]
    FROM (
        -- include sources/parsed_stock_lines.sql
    )
    WHERE is_record AND len(cells) = 3
)
SELECT
    dataset,
    field_name,
    count(*) AS n_misfits,
    count(DISTINCT file_name) AS n_files,
    min(line_id) AS first_line_id,
    max(landed_at) AS last_landed_at
FROM (SELECT *, unnest(misfit_names) AS field_name FROM misfit_lines)
WHERE field_name IS NOT NULL
GROUP BY ALL
