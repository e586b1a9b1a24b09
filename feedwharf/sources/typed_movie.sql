-- The movie columns from the map of fitting values in the column "field".
{
    title: field['Title'],
    us_gross: field['US_Gross']::BIGINT,
    worldwide_gross: field['Worldwide_Gross']::BIGINT,
    us_dvd_sales: field['US_DVD_Sales']::BIGINT,
    production_budget: field['Production_Budget']::BIGINT,
    release_date: field['Release_Date']::DATE,
    mpaa_rating: field['MPAA_Rating'],
    running_time_min: field['Running_Time_min']::INTEGER,
    distributor: field['Distributor'],
    source: field['Source'],
    major_genre: field['Major_Genre'],
    creative_type: field['Creative_Type'],
    director: field['Director'],
    rotten_tomatoes_rating: field['Rotten_Tomatoes_Rating']::INTEGER,
    imdb_rating: field['IMDB_Rating']::FLOAT,
    imdb_votes: field['IMDB_Votes']::INTEGER
}
