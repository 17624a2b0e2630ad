-- uses: movies_dated, br_movie_genres
SELECT m.id, m.title, m.full_date AS release_date, count(r.id) AS num_rivals,
       COALESCE(sum(r.revenue), 0) AS rival_revenue,
       100 * m.revenue / (m.revenue + COALESCE(sum(r.revenue), 0)) AS market_share_pct
FROM movies_dated m
LEFT JOIN (SELECT DISTINCT a.movie_id, b.movie_id AS rival_id
           FROM br_movie_genres a JOIN br_movie_genres b ON b.genre_id = a.genre_id AND b.movie_id <> a.movie_id
           JOIN movies_dated x ON x.id = a.movie_id
           JOIN movies_dated y ON y.id = b.movie_id AND abs(date_diff('day', x.full_date, y.full_date)) <= 7) p
  ON p.movie_id = m.id
LEFT JOIN movies_dated r ON r.id = p.rival_id
WHERE m.id IN (SELECT movie_id FROM br_movie_genres)
GROUP BY m.id, m.title, m.full_date, m.revenue
