-- uses: dim_date, dim_genre, dim_production_company, dim_production_countries, dim_spoken_language, fact_movies, dim_ratings, br_movie_genres, br_movie_companies, br_movie_countries, br_movie_languages
SELECT 'pk_dim_date' AS constraint_name,
       (SELECT count(*) FROM dim_date WHERE date_id IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE NOT (date_id IS NULL) GROUP BY date_id) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_dim_genre' AS constraint_name,
       (SELECT count(*) FROM dim_genre WHERE genre_id IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_genre WHERE NOT (genre_id IS NULL) GROUP BY genre_id) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_dim_production_company' AS constraint_name,
       (SELECT count(*) FROM dim_production_company WHERE company_id IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_production_company WHERE NOT (company_id IS NULL) GROUP BY company_id) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_dim_production_countries' AS constraint_name,
       (SELECT count(*) FROM dim_production_countries WHERE iso_3166_1 IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_production_countries WHERE NOT (iso_3166_1 IS NULL) GROUP BY iso_3166_1) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_dim_spoken_language' AS constraint_name,
       (SELECT count(*) FROM dim_spoken_language WHERE iso_639_1 IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_spoken_language WHERE NOT (iso_639_1 IS NULL) GROUP BY iso_639_1) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_fact_movies' AS constraint_name,
       (SELECT count(*) FROM fact_movies WHERE id IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_movies WHERE NOT (id IS NULL) GROUP BY id) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_dim_ratings' AS constraint_name,
       (SELECT count(*) FROM dim_ratings WHERE id IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_ratings WHERE NOT (id IS NULL) GROUP BY id) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_br_movie_genres' AS constraint_name,
       (SELECT count(*) FROM br_movie_genres WHERE movie_id IS NULL OR genre_id IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM br_movie_genres WHERE NOT (movie_id IS NULL OR genre_id IS NULL) GROUP BY movie_id, genre_id) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_br_movie_companies' AS constraint_name,
       (SELECT count(*) FROM br_movie_companies WHERE movie_id IS NULL OR company_id IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM br_movie_companies WHERE NOT (movie_id IS NULL OR company_id IS NULL) GROUP BY movie_id, company_id) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_br_movie_countries' AS constraint_name,
       (SELECT count(*) FROM br_movie_countries WHERE movie_id IS NULL OR iso_3166_1 IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM br_movie_countries WHERE NOT (movie_id IS NULL OR iso_3166_1 IS NULL) GROUP BY movie_id, iso_3166_1) WHERE n > 1) AS violations
UNION ALL
SELECT 'pk_br_movie_languages' AS constraint_name,
       (SELECT count(*) FROM br_movie_languages WHERE movie_id IS NULL OR iso_639_1 IS NULL)
       + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM br_movie_languages WHERE NOT (movie_id IS NULL OR iso_639_1 IS NULL) GROUP BY movie_id, iso_639_1) WHERE n > 1) AS violations
UNION ALL
SELECT 'fk_fact_movies_dim_date',
       (SELECT count(*) FROM fact_movies c WHERE NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_id = c.date_id))
UNION ALL
SELECT 'fk_dim_ratings_fact_movies',
       (SELECT count(*) FROM dim_ratings c WHERE NOT EXISTS (SELECT 1 FROM fact_movies p WHERE p.id = c.id))
UNION ALL
SELECT 'fk_br_movie_genres_fact_movies',
       (SELECT count(*) FROM br_movie_genres c WHERE NOT EXISTS (SELECT 1 FROM fact_movies p WHERE p.id = c.movie_id))
UNION ALL
SELECT 'fk_br_movie_genres_dim_genre',
       (SELECT count(*) FROM br_movie_genres c WHERE NOT EXISTS (SELECT 1 FROM dim_genre p WHERE p.genre_id = c.genre_id))
UNION ALL
SELECT 'fk_br_movie_companies_fact_movies',
       (SELECT count(*) FROM br_movie_companies c WHERE NOT EXISTS (SELECT 1 FROM fact_movies p WHERE p.id = c.movie_id))
UNION ALL
SELECT 'fk_br_movie_companies_dim_production_company',
       (SELECT count(*) FROM br_movie_companies c WHERE NOT EXISTS (SELECT 1 FROM dim_production_company p WHERE p.company_id = c.company_id))
UNION ALL
SELECT 'fk_br_movie_countries_fact_movies',
       (SELECT count(*) FROM br_movie_countries c WHERE NOT EXISTS (SELECT 1 FROM fact_movies p WHERE p.id = c.movie_id))
UNION ALL
SELECT 'fk_br_movie_countries_dim_production_countries',
       (SELECT count(*) FROM br_movie_countries c WHERE NOT EXISTS (SELECT 1 FROM dim_production_countries p WHERE p.iso_3166_1 = c.iso_3166_1))
UNION ALL
SELECT 'fk_br_movie_languages_fact_movies',
       (SELECT count(*) FROM br_movie_languages c WHERE NOT EXISTS (SELECT 1 FROM fact_movies p WHERE p.id = c.movie_id))
UNION ALL
SELECT 'fk_br_movie_languages_dim_spoken_language',
       (SELECT count(*) FROM br_movie_languages c WHERE NOT EXISTS (SELECT 1 FROM dim_spoken_language p WHERE p.iso_639_1 = c.iso_639_1))
