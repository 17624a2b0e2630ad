-- uses: clean_movies
SELECT DISTINCT movie_id AS id, ratings_summary.avg_rating AS avg_rating,
       ratings_summary.total_ratings AS total_ratings, ratings_summary.std_dev AS std_dev, last_rated
FROM rating_docs
WHERE movie_id IN (SELECT id FROM clean_movies)
