-- DuckDB divides decimals in floating point, so the exact quotient is taken in millionths.
SELECT
    name,
    weight_in_lbs,
    weight_in_lbs / 2.2::DOUBLE AS weight_in_kg,
    CAST(
        CAST(sign(weight_in_lbs) * ((abs(weight_in_lbs::HUGEINT) * 10000000 + 11) // 22) AS DECIMAL(27, 0))
            * 0.000001
        AS DECIMAL(27, 6)
    ) AS weight_in_kg_2
FROM cars
