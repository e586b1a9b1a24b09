-- The rows of stock_lines with is_record, is_sound, is_complete, in_clean_file and their fields.
WITH split AS (
    SELECT
        *,
        coalesce(NOT regexp_full_match(line, '[ \t]*'), false) AND line_no <> 1 AS is_record,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
        ) AS cells,
        cells[2] AS text,
        'MMM d yyyy' AS pattern
    FROM stock_lines
),
typed AS (
    SELECT
        * EXCLUDE (text, pattern),
        cells[1] AS symbol,
        (
            -- include functions/parsed_date.sql
        ) AS date,
        CASE WHEN regexp_full_match(cells[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(cells[3] AS FLOAT)
        END AS price
    FROM split
)
SELECT
    *,
    is_record AND len(cells) = 3
        AND (date IS NULL) = (cells[2] IS NULL)
        AND (price IS NULL) = (cells[3] IS NULL) AS is_sound,
    is_sound AND list_count(cells) = 3 AS is_complete,
    bool_and(line IS NOT NULL AND is_sound = is_record) OVER (PARTITION BY file_name) AS in_clean_file
FROM typed
