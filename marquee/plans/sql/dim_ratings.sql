-- uses: clean_ratings
SELECT id, avg_rating, total_ratings, std_dev, last_rated FROM (
  SELECT id, CASE WHEN isnan(avg_rating) THEN NULL ELSE avg_rating END AS avg_rating, total_ratings,
         CASE WHEN isnan(std_dev) THEN NULL ELSE std_dev END AS std_dev, last_rated
  FROM clean_ratings)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_rated DESC NULLS LAST, total_ratings DESC NULLS LAST,
                           avg_rating DESC NULLS LAST, std_dev DESC NULLS LAST) = 1
