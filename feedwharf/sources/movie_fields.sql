-- The declared movie fields, as json_records.sql takes them.
FROM (
    VALUES
        ('Title', 'string'), ('US_Gross', 'bigint'), ('Worldwide_Gross', 'bigint'),
        ('US_DVD_Sales', 'bigint'), ('Production_Budget', 'bigint'), ('Release_Date', 'd-MMM-yy'),
        ('MPAA_Rating', 'string'), ('Running_Time_min', 'int'), ('Distributor', 'string'),
        ('Source', 'string'), ('Major_Genre', 'string'), ('Creative_Type', 'string'),
        ('Director', 'string'), ('Rotten_Tomatoes_Rating', 'int'), ('IMDB_Rating', 'fraction'),
        ('IMDB_Votes', 'int')
) AS fields(name, type)
