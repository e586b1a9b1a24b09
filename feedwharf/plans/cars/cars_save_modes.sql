SELECT unnest(['append', 'ignore', 'error_if_exists']) AS save_mode, * FROM cars
UNION ALL
SELECT unnest(['append', 'overwrite']), * FROM more_cars
