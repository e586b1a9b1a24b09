SELECT * REPLACE (
    nullif(title, '') AS title,
    make_date(
        1931 + (year(release_date) + 69) % 100, month(release_date), day(release_date)
    ) AS release_date,
    nullif(mpaa_rating, '') AS mpaa_rating,
    nullif(distributor, '') AS distributor,
    nullif(source, '') AS source,
    nullif(major_genre, '') AS major_genre,
    nullif(creative_type, '') AS creative_type,
    nullif(director, '') AS director
)
FROM movies
