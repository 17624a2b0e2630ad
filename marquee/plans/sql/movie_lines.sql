SELECT source_file, line_no, id, title,
       COALESCE(
         CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(release_date, '%m/%d/%Y') AS DATE) END,
         CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(release_date, '%d-%m-%Y') AS DATE) END,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END) AS release_date,
       CASE WHEN regexp_full_match(budget, '\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(budget) AS DOUBLE) ELSE 0 END AS budget,
       CASE WHEN regexp_full_match(revenue, '\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(revenue) AS DOUBLE) ELSE 0 END AS revenue
FROM movies_raw
