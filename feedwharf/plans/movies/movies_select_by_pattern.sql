SELECT title, us_gross, worldwide_gross, mpaa_rating, rotten_tomatoes_rating, imdb_rating FROM movies
