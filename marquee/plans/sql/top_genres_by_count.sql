-- uses: br_movie_genres, dim_genre
SELECT g.genre_name, count(*) AS count FROM br_movie_genres b JOIN dim_genre g ON g.genre_id = b.genre_id
GROUP BY g.genre_name ORDER BY count DESC, g.genre_name LIMIT 10
