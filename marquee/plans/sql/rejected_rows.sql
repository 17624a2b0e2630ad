-- uses: movie_lines
SELECT source_file, line_no, id, title,
       CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9]+') THEN 'bad_id'
            WHEN budget < 100000 THEN 'low_budget'
            WHEN revenue < 100000 THEN 'low_revenue' END AS reason
FROM movie_lines
WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9]+') OR budget < 100000 OR revenue < 100000
