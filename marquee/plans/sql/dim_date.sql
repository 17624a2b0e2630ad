-- uses: clean_movies
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT release_date AS d FROM clean_movies)
