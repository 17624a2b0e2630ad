-- uses: company_tokens
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS company_id, name AS company_name
FROM (SELECT DISTINCT name FROM company_tokens)
