-- uses: fact_movies, br_movie_companies, dim_production_company
SELECT c.company_name, count(DISTINCT f.id) AS num_movies,
       (20000 * (count(DISTINCT CASE WHEN f.revenue > f.budget THEN f.id END)) + (count(DISTINCT f.id))) // (2 * (count(DISTINCT f.id))) / 100.0 AS success_rate,
       sum(f.revenue) AS total_revenue
FROM fact_movies f JOIN br_movie_companies b ON b.movie_id = f.id
JOIN dim_production_company c ON c.company_id = b.company_id
WHERE c.company_name <> 'NaN'
GROUP BY c.company_name ORDER BY num_movies DESC, c.company_name
