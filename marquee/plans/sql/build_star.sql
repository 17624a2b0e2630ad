-- uses: dim_date, fact_movies, dim_genre, dim_production_company, dim_production_countries, dim_spoken_language, dim_ratings, br_movie_genres, br_movie_companies, br_movie_countries, br_movie_languages
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'fact_movies', count(*) FROM fact_movies
UNION ALL SELECT 'dim_genre', count(*) FROM dim_genre
UNION ALL SELECT 'dim_production_company', count(*) FROM dim_production_company
UNION ALL SELECT 'dim_production_countries', count(*) FROM dim_production_countries
UNION ALL SELECT 'dim_spoken_language', count(*) FROM dim_spoken_language
UNION ALL SELECT 'dim_ratings', count(*) FROM dim_ratings
UNION ALL SELECT 'br_movie_genres', count(*) FROM br_movie_genres
UNION ALL SELECT 'br_movie_companies', count(*) FROM br_movie_companies
UNION ALL SELECT 'br_movie_countries', count(*) FROM br_movie_countries
UNION ALL SELECT 'br_movie_languages', count(*) FROM br_movie_languages
