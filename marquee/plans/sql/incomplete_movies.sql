-- uses: valid_movies
SELECT id, title, release_date IS NULL AS needs_date, budget = 0 AS needs_budget, revenue = 0 AS needs_revenue
FROM valid_movies WHERE release_date IS NULL OR budget = 0 OR revenue = 0
