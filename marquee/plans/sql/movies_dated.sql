-- uses: fact_movies, dim_date
SELECT f.id, f.title, f.budget, f.revenue, d.full_date, d.year, d.quarter, d.month, d.month_name
FROM fact_movies f JOIN dim_date d ON d.date_id = f.date_id
