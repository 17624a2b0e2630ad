-- uses: genre_tokens, dim_genre
SELECT DISTINCT t.movie_id, g.genre_id FROM genre_tokens t JOIN dim_genre g ON g.genre_name = t.name
