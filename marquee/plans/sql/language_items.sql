-- uses: clean_attributes
SELECT movie_id, it.iso_639_1 AS iso_639_1, it.name AS raw_name,
       CASE WHEN it.name IS NULL OR it.name IN ('', '?????')
            THEN CASE it.iso_639_1 WHEN 'sh' THEN 'Serbo-Croatian' WHEN 'kn' THEN 'Kannada'
                 ELSE (SELECT min(c.name) FROM language_codes c WHERE c.iso_639_1 = it.iso_639_1) END
            ELSE it.name END AS name
FROM (
  SELECT id AS movie_id, unnest(from_json(j, '[{"iso_639_1": "VARCHAR", "name": "VARCHAR"}]')) AS it
  FROM (SELECT id, regexp_replace(regexp_replace(spoken_languages, '([\[{,:]\s*)''', '\1"', 'g'),
                                  '''(\s*[,:}\]])', '"\1', 'g') AS j
        FROM clean_attributes)
  WHERE json_valid(j))
WHERE it.iso_639_1 IS NOT NULL
