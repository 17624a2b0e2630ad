-- uses: clean_movies
SELECT id, title, CAST(strftime(release_date, '%Y%m%d') AS INTEGER) AS date_id, budget, revenue
FROM clean_movies
