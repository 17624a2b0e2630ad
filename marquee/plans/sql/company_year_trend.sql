-- uses: fact_movies, dim_date, br_movie_companies, dim_production_company
SELECT c.company_name, d.year, count(DISTINCT f.id) AS num_movies, sum(f.revenue) AS total_revenue
FROM fact_movies f JOIN dim_date d ON d.date_id = f.date_id
JOIN br_movie_companies b ON b.movie_id = f.id
JOIN dim_production_company c ON c.company_id = b.company_id
WHERE c.company_name <> 'NaN'
GROUP BY c.company_name, d.year ORDER BY c.company_name, d.year
