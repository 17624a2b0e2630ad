-- uses: valid_movies, clean_movies
SELECT c.id, c.title, c.release_date, m.release_date AS saved_date,
       CASE WHEN m.release_date IS NULL THEN 'unconfirmed' WHEN m.release_date = c.release_date THEN 'confirmed'
            ELSE 'contradicted' END AS verdict
FROM clean_movies c
JOIN valid_movies v ON v.id = c.id AND v.release_date IS NULL
LEFT JOIN (SELECT id, release_date FROM money_batches
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, line_no) = 1) m ON m.id = c.id
