-- uses: language_items, dim_spoken_language
SELECT DISTINCT movie_id, iso_639_1 FROM language_items
WHERE iso_639_1 IN (SELECT iso_639_1 FROM dim_spoken_language)
