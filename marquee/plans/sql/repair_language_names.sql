-- uses: raw_list_items
SELECT DISTINCT code AS iso_639_1, name AS raw_name,
       CASE WHEN name IS NULL OR name IN ('', '?????')
            THEN CASE code WHEN 'sh' THEN 'Serbo-Croatian' WHEN 'kn' THEN 'Kannada'
                 ELSE (SELECT min(c.name) FROM language_codes c WHERE c.iso_639_1 = code) END
            ELSE name END AS name
FROM raw_list_items WHERE kind = 'language' AND code IS NOT NULL
