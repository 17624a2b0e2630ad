-- uses: fact_movies, dim_ratings, br_movie_genres, br_movie_companies, br_movie_countries, br_movie_languages
SELECT f.id, f.title, f.budget, f.revenue, r.avg_rating, r.total_ratings,
       (SELECT count(*) FROM br_movie_genres b WHERE b.movie_id = f.id) AS num_genres,
       (SELECT count(*) FROM br_movie_companies b WHERE b.movie_id = f.id) AS num_companies,
       (SELECT count(*) FROM br_movie_countries b WHERE b.movie_id = f.id) AS num_countries,
       (SELECT count(*) FROM br_movie_languages b WHERE b.movie_id = f.id) AS num_languages
FROM fact_movies f LEFT JOIN dim_ratings r ON r.id = f.id
