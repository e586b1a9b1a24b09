SELECT *, 'cars' AS from_batch FROM cars ANTI JOIN more_cars USING (name, year)
UNION ALL
SELECT DISTINCT *, 'more_cars' FROM more_cars WHERE name IS NOT NULL AND year IS NOT NULL
