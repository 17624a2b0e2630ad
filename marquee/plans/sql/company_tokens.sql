-- uses: clean_attributes
SELECT movie_id, name FROM (
  SELECT id AS movie_id, regexp_replace(t, '^\s+|\s+$', '', 'g') AS name
  FROM clean_attributes, unnest(string_split(production_companies, ',')) AS u(t))
WHERE name <> ''
