-- uses: valid_movies
SELECT w.title, count(h.title) FILTER (WHERE h.status = 'error') AS failed_attempts
FROM (SELECT DISTINCT title FROM valid_movies WHERE release_date IS NULL) w
LEFT JOIN date_hits h ON h.title = w.title
GROUP BY w.title
HAVING count(h.title) FILTER (WHERE h.status IN ('ok', 'empty')) = 0
