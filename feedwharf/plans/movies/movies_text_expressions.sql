SELECT
    *,
    us_gross + worldwide_gross + us_dvd_sales AS reported_total,
    worldwide_gross / production_budget AS budget_multiple
FROM movies
WHERE production_budget > 10000000
