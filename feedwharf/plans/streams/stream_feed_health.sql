SELECT
    dataset,
    landed_at::DATE AS landed_date,
    count(*) FILTER (is_record) AS n_records,
    count(*) FILTER (is_record AND NOT is_sound) AS n_malformed,
    count(*) FILTER (line IS NULL) AS n_unreadable,
    n_malformed / nullif(n_records, 0) AS malformed_share
FROM (
    -- include sources/checked_lines.sql
)
GROUP BY dataset, landed_date
