-- uses: fact_movies, dim_ratings
SELECT f.title, r.avg_rating, r.total_ratings
FROM fact_movies f JOIN dim_ratings r ON r.id = f.id
ORDER BY r.avg_rating DESC NULLS LAST, r.total_ratings DESC NULLS LAST, f.id LIMIT 10
