-- uses: rank_in_year
SELECT * FROM rank_in_year WHERE year_rank <= 5 ORDER BY year, year_rank
