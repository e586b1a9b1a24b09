SELECT
    file_name,
    count(*) FILTER (is_complete) AS n_quotes,
    min(date) FILTER (is_complete) AS first_date,
    max(date) FILTER (is_complete) AS last_date
FROM (
    -- include sources/parsed_stock_lines.sql
)
GROUP BY file_name
