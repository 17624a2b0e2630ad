-- uses: br_movie_companies, dim_production_company
SELECT c.company_name, count(DISTINCT b.movie_id) AS approx_movies
FROM br_movie_companies b JOIN dim_production_company c ON c.company_id = b.company_id
WHERE c.company_name <> 'NaN' GROUP BY c.company_name
