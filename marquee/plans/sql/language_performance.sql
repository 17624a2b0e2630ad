-- uses: fact_movies, br_movie_languages, dim_spoken_language, dim_ratings
SELECT l.iso_639_1, l.name AS language_name, count(DISTINCT f.id) AS num_movies, sum(f.revenue) AS total_revenue,
       CASE WHEN count(r.avg_rating) = 0 THEN NULL ELSE ((200 * CAST(sum(CAST(r.avg_rating AS DECIMAL(38,12))) * 1000000000000 AS HUGEINT) + count(r.avg_rating) * 1000000000000) // (2 * count(r.avg_rating) * 1000000000000)) / 100.0 END AS avg_rating
FROM fact_movies f JOIN br_movie_languages b ON b.movie_id = f.id
JOIN dim_spoken_language l ON l.iso_639_1 = b.iso_639_1
LEFT JOIN dim_ratings r ON r.id = f.id
GROUP BY l.iso_639_1, l.name ORDER BY total_revenue DESC, l.iso_639_1
