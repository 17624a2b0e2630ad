-- uses: dim_ratings, fact_movies
SELECT 'avg_rating' AS measure, CAST(avg_rating AS DOUBLE) AS value FROM dim_ratings
UNION ALL SELECT 'total_ratings', CAST(total_ratings AS DOUBLE) FROM dim_ratings
UNION ALL SELECT 'std_dev', CAST(std_dev AS DOUBLE) FROM dim_ratings
UNION ALL SELECT 'budget', budget FROM fact_movies
UNION ALL SELECT 'revenue', revenue FROM fact_movies
