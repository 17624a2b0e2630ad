-- uses: br_movie_countries, dim_production_countries
SELECT c.name, count(*) AS count
FROM br_movie_countries b JOIN dim_production_countries c ON c.iso_3166_1 = b.iso_3166_1
GROUP BY c.name ORDER BY count DESC, c.name LIMIT 5
