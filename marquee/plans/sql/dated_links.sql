-- uses: dated_attributes
SELECT kind, id, day, day = max(day) OVER (PARTITION BY id) AS newest, name, label FROM (
  SELECT 'genre' AS kind, id, day, regexp_replace(t, '^\s+|\s+$', '', 'g') AS name, NULL AS label
  FROM dated_attributes, unnest(string_split(genres, ',')) AS u(t)
  UNION ALL
  SELECT 'company', id, day, regexp_replace(t, '^\s+|\s+$', '', 'g'), NULL
  FROM dated_attributes, unnest(string_split(production_companies, ',')) AS u(t)
  UNION ALL
  SELECT 'country', id, day, it.iso_3166_1, it.name FROM (
    SELECT id, day, unnest(from_json(j, '[{"iso_3166_1": "VARCHAR", "name": "VARCHAR"}]')) AS it
    FROM (SELECT id, day, regexp_replace(regexp_replace(production_countries, '([\[{,:]\s*)''', '\1"', 'g'),
                                         '''(\s*[,:}\]])', '"\1', 'g') AS j FROM dated_attributes)
    WHERE json_valid(j))
  UNION ALL
  SELECT 'language', id, day, it.iso_639_1, it.name FROM (
    SELECT id, day, unnest(from_json(j, '[{"iso_639_1": "VARCHAR", "name": "VARCHAR"}]')) AS it
    FROM (SELECT id, day, regexp_replace(regexp_replace(spoken_languages, '([\[{,:]\s*)''', '\1"', 'g'),
                                         '''(\s*[,:}\]])', '"\1', 'g') AS j FROM dated_attributes)
    WHERE json_valid(j))
  UNION ALL  -- rows without any name still count as the movie's newest
  SELECT 'row', id, day, 'row', NULL FROM dated_attributes)
WHERE name <> '' OR kind IN ('country', 'language') AND name IS NOT NULL
