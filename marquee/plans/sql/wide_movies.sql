-- uses: clean_movies, clean_attributes, clean_ratings
SELECT m.id, m.title, m.release_date, m.budget, m.revenue, a.genres, a.production_companies,
       a.production_countries, a.spoken_languages, r.avg_rating, r.total_ratings, r.std_dev, r.last_rated
FROM clean_movies m LEFT JOIN clean_attributes a ON a.id = m.id LEFT JOIN clean_ratings r ON r.id = m.id
