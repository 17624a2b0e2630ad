-- uses: fact_movies
SELECT title, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM fact_movies
