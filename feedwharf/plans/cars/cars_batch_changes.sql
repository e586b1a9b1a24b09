WITH batch AS (
    SELECT *, true AS is_stored FROM (FROM more_cars INTERSECT FROM cars)
    UNION ALL
    SELECT *, false FROM (FROM more_cars EXCEPT FROM cars)
),
stored_keys AS (SELECT name, year, count(*) AS n_rows FROM cars GROUP BY ALL)
SELECT batch.* EXCLUDE (is_stored), CASE
    WHEN batch.name IS NULL OR batch.year IS NULL THEN 'unidentified'
    WHEN is_stored THEN 'repeat'
    WHEN n_rows > 0 THEN 'revision'
    ELSE 'new'
END AS change, coalesce(n_rows, 0) AS n_stored
FROM batch LEFT JOIN stored_keys USING (name, year)
