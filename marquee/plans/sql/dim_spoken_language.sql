-- uses: language_items
SELECT iso_639_1, min(name) AS name FROM language_items GROUP BY iso_639_1
