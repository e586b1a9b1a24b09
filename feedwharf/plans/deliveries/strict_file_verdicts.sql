SELECT
    dataset,
    file_name,
    count(*) FILTER (is_record) AS n_records,
    count(*) FILTER (is_record AND NOT is_sound) AS n_malformed,
    count(*) FILTER (line IS NULL) AS n_unreadable,
    min(line_no) FILTER (line IS NULL OR is_record AND NOT is_sound) AS first_bad_line,
    bool_and(in_clean_file) AS accepted
FROM (
    -- include sources/checked_lines.sql
)
GROUP BY ALL
