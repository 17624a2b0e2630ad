-- uses: country_items
SELECT iso_3166_1, min(name) AS name FROM country_items
WHERE iso_3166_1 IS NOT NULL AND name IS NOT NULL GROUP BY iso_3166_1
