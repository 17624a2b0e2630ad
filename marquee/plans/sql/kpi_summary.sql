-- uses: fact_movies, dim_ratings
SELECT count(*) AS num_movies, sum(f.budget) AS total_budget, sum(f.revenue) AS total_revenue,
       sum(f.revenue) - sum(f.budget) AS total_profit,
       count(*) FILTER (WHERE f.revenue > f.budget) AS profitable_movies, avg(r.avg_rating) AS avg_rating
FROM fact_movies f LEFT JOIN dim_ratings r ON r.id = f.id
