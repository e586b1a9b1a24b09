WITH cells AS (
    SELECT dataset, file_name, landed_at, unnest(fields, recursive := true)
    FROM (
        -- include plans/deliveries/json_fields_by_line.sql
    )
)
SELECT
    dataset,
    date_trunc('month', landed_at)::DATE AS landed_month,
    name AS field_name,
    kind AS value_kind,
    count(*) AS n_records,
    count(DISTINCT file_name) AS n_files,
    CASE dataset
        WHEN 'cars' THEN name IN (
            'Name', 'Miles_per_Gallon', 'Cylinders', 'Displacement', 'Horsepower', 'Weight_in_lbs',
            'Acceleration', 'Year', 'Origin'
        )
        ELSE name IN (
            'Title', 'US_Gross', 'Worldwide_Gross', 'US_DVD_Sales', 'Production_Budget',
            'Release_Date', 'MPAA_Rating', 'Running_Time_min', 'Distributor', 'Source',
            'Major_Genre', 'Creative_Type', 'Director', 'Rotten_Tomatoes_Rating', 'IMDB_Rating',
            'IMDB_Votes'
        )
    END AS declared
FROM cells
GROUP BY ALL
