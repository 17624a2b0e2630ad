-- uses: clean_movies, clean_attributes, clean_ratings
SELECT 'movies' AS table_name, count(*) AS row_count FROM clean_movies
UNION ALL SELECT 'attributes', count(*) FROM clean_attributes
UNION ALL SELECT 'ratings', count(*) FROM clean_ratings
