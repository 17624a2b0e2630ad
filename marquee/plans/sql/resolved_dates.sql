-- uses: valid_movies
SELECT w.title, r.release_date
FROM (SELECT DISTINCT title FROM valid_movies WHERE release_date IS NULL) w
LEFT JOIN (
  SELECT l.title,
         min(CASE WHEN regexp_full_match(h.hit_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(h.hit_release_date, '%Y-%m-%d') AS DATE) END) AS release_date
  FROM (SELECT title, max(requested_at) AS requested_at
        FROM date_hits WHERE status IN ('ok', 'empty') GROUP BY title) l
  LEFT JOIN date_hits h
    ON h.title = l.title AND h.requested_at = l.requested_at AND h.status = 'ok' AND h.hit_rank = 1
  GROUP BY l.title) r ON r.title = w.title
