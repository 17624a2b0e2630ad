-- uses: fact_movies, dim_ratings, dim_date
SELECT d.year, avg(r.avg_rating) AS avg_rating
FROM fact_movies f JOIN dim_ratings r ON r.id = f.id JOIN dim_date d ON d.date_id = f.date_id
GROUP BY d.year ORDER BY d.year
