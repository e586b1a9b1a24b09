WITH text_copy AS (
    -- include plans/movies/movies_tsv_round_trip.sql
)
SELECT
    'tsv' AS sink,
    * EXCLUDE (is_copy),
    count(*) FILTER (NOT is_copy) AS n_source,
    count(*) FILTER (is_copy) AS n_copy
FROM (SELECT *, false AS is_copy FROM movies UNION ALL SELECT *, true FROM text_copy)
GROUP BY ALL
HAVING n_source <> n_copy
