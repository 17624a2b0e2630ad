-- uses: genre_tokens
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS genre_id, name AS genre_name
FROM (SELECT DISTINCT name FROM genre_tokens)
