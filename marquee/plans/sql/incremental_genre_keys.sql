-- uses: parted_clean
-- with: part = CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE)
WITH first_seen AS (SELECT id, min(part) AS first_delivery FROM parted_clean GROUP BY id),
attrs AS (
  SELECT DISTINCT TRY_CAST(a.id AS BIGINT) AS id, a.genres, a.production_companies, a.production_countries,
         a.spoken_languages, a.delivered_at, CAST(timezone('UTC', a.delivered_at) AS DATE) AS d
  FROM movie_attributes a
  JOIN first_seen f ON f.id = TRY_CAST(a.id AS BIGINT)
  WHERE regexp_full_match(a.id, '[0-9]+') AND f.first_delivery <= CAST(timezone('UTC', a.delivered_at) AS DATE)
    AND NOT (a.genres IS NULL AND a.production_companies IS NULL
             AND (a.production_countries IS NULL OR regexp_full_match(a.production_countries, '\[\s*\]'))
             AND (a.spoken_languages IS NULL OR regexp_full_match(a.spoken_languages, '\[\s*\]')))),
tokens AS (SELECT d, regexp_replace(t, '^\s+|\s+$', '', 'g') AS name
           FROM attrs, unnest(string_split(genres, ',')) AS u(t)),
firsts AS (SELECT name, min(d) AS first_delivery FROM tokens WHERE name <> '' GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY first_delivery, name) AS INTEGER) AS genre_id,
       name AS genre_name, first_delivery
FROM firsts
