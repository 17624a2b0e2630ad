-- uses: fact_movies, br_movie_genres, dim_genre
SELECT g.genre_name, f.title, f.revenue,
       CAST(row_number() OVER (PARTITION BY g.genre_name ORDER BY f.revenue DESC, f.id) AS INTEGER) AS genre_rank
FROM fact_movies f JOIN br_movie_genres b ON b.movie_id = f.id JOIN dim_genre g ON g.genre_id = b.genre_id
