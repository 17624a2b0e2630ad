SELECT 'country' AS kind, it.iso_3166_1 AS code, it.name AS name FROM (
  SELECT unnest(from_json(j, '[{"iso_3166_1": "VARCHAR", "name": "VARCHAR"}]')) AS it
  FROM (SELECT regexp_replace(regexp_replace(production_countries, '([\[{,:]\s*)''', '\1"', 'g'),
                              '''(\s*[,:}\]])', '"\1', 'g') AS j FROM movie_attributes)
  WHERE json_valid(j))
UNION ALL
SELECT 'language', it.iso_639_1, it.name FROM (
  SELECT unnest(from_json(j, '[{"iso_639_1": "VARCHAR", "name": "VARCHAR"}]')) AS it
  FROM (SELECT regexp_replace(regexp_replace(spoken_languages, '([\[{,:]\s*)''', '\1"', 'g'),
                              '''(\s*[,:}\]])', '"\1', 'g') AS j FROM movie_attributes)
  WHERE json_valid(j))
