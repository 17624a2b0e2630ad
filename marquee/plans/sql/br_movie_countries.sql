-- uses: country_items, dim_production_countries
SELECT DISTINCT movie_id, iso_3166_1 FROM country_items
WHERE iso_3166_1 IN (SELECT iso_3166_1 FROM dim_production_countries)
