SELECT * FROM (
    VALUES
        (1, 'cars_dupe.json', 'written', (SELECT count(*) FROM cars)),
        (2, 'cars.json', 'reserved_name', NULL),
        (3, 'stocks.csv', 'reserved_name', NULL),
        (4, 'cars_dupe.json', 'overwrites_input', (SELECT count(*) FROM cars))
) AS attempts(attempt, target, outcome, n_rows)
