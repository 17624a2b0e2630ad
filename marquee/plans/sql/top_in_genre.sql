-- uses: rank_in_genre
SELECT * FROM rank_in_genre WHERE genre_rank <= 5 ORDER BY genre_name, genre_rank
