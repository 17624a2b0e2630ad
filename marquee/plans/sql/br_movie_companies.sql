-- uses: company_tokens, dim_production_company
SELECT DISTINCT t.movie_id, c.company_id FROM company_tokens t JOIN dim_production_company c ON c.company_name = t.name
