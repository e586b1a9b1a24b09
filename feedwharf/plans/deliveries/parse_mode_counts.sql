WITH checked AS (
    -- include sources/checked_lines.sql
),
totals AS (
    SELECT
        dataset,
        count(*) FILTER (is_record) AS n_records,
        count(*) FILTER (is_record) AS permissive,
        count(*) FILTER (is_sound) AS drop_malformed,
        count(*) FILTER (is_record AND in_clean_file) AS fail_fast
    FROM (SELECT unnest(['cars', 'movies', 'stocks']) AS dataset) LEFT JOIN checked USING (dataset)
    GROUP BY dataset
)
SELECT dataset, parse_mode, n_rows, n_records - n_rows AS n_lost
FROM totals UNPIVOT (n_rows FOR parse_mode IN (permissive, drop_malformed, fail_fast))
