-- uses: valid_movies, resolved_dates
SELECT id, title, release_date, budget, revenue FROM (
  SELECT d.id, d.title, d.release_date,
         CASE WHEN d.budget = 0 AND p.budget IS NOT NULL THEN p.budget ELSE d.budget END AS budget,
         CASE WHEN d.revenue = 0 AND p.revenue IS NOT NULL THEN p.revenue ELSE d.revenue END AS revenue
  FROM (SELECT v.id, v.title, COALESCE(v.release_date, r.release_date) AS release_date, v.budget, v.revenue
        FROM valid_movies v LEFT JOIN resolved_dates r ON v.release_date IS NULL AND r.title = v.title) d
  LEFT JOIN (SELECT id, budget, revenue FROM money_batches
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, line_no) = 1) p
    ON p.id = d.id
  WHERE d.release_date IS NOT NULL)
WHERE budget >= 100000 AND revenue >= 100000
