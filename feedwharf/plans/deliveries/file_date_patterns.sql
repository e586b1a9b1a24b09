WITH texts AS (
    SELECT dataset, file_name, nullif(list_filter(
        fields,
        lambda field: field.kind = 'string'
            AND field.name = if(dataset = 'cars', 'Year', 'Release_Date')
    )[1].text, '') AS text
    FROM (
        -- include plans/deliveries/json_fields_by_line.sql
    )
    UNION ALL
    SELECT 'stocks', file_name, if(is_record AND len(cells) = 3, cells[2], NULL)
    FROM (
        -- include sources/parsed_stock_lines.sql
    )
),
trials AS (
    SELECT
        *,
        unnest(['yyyy-MM-dd', 'dd-MM-yyyy', 'd-MMM-yy', 'dd MMM yy', 'MMM d yyyy']) AS pattern,
        unnest([1, 2, 3, 4, 5]) AS preference
    FROM texts
),
counted AS (
    SELECT dataset, file_name, pattern, preference, count(text) AS n_dates, count(
        -- include functions/parsed_date.sql
    ) AS n_matching
    FROM trials
    GROUP BY ALL
)
SELECT dataset, file_name, n_dates, if(n_matching > 0, pattern, NULL) AS date_pattern, n_matching
FROM counted
QUALIFY row_number() OVER (PARTITION BY dataset, file_name ORDER BY n_matching DESC, preference) = 1
