-- uses: clean_movies
SELECT DISTINCT CAST(a.id AS BIGINT) AS id, a.genres, a.production_companies,
       a.production_countries, a.spoken_languages, a.delivered_at
FROM movie_attributes a
WHERE regexp_full_match(a.id, '[0-9]+')
  AND TRY_CAST(a.id AS BIGINT) IN (SELECT id FROM clean_movies)
  AND NOT (a.genres IS NULL AND a.production_companies IS NULL
           AND (a.production_countries IS NULL OR regexp_full_match(a.production_countries, '\[\s*\]'))
           AND (a.spoken_languages IS NULL OR regexp_full_match(a.spoken_languages, '\[\s*\]')))
