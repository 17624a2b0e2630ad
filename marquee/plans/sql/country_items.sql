-- uses: clean_attributes
SELECT movie_id, it.iso_3166_1 AS iso_3166_1, it.name AS name FROM (
  SELECT id AS movie_id, unnest(from_json(j, '[{"iso_3166_1": "VARCHAR", "name": "VARCHAR"}]')) AS it
  FROM (SELECT id, regexp_replace(regexp_replace(production_countries, '([\[{,:]\s*)''', '\1"', 'g'),
                                  '''(\s*[,:}\]])', '"\1', 'g') AS j
        FROM clean_attributes)
  WHERE json_valid(j))
