-- uses: movies_dated
SELECT year, title, revenue,
       CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, id) AS INTEGER) AS year_rank
FROM movies_dated
