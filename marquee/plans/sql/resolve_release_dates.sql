-- uses: resolved_dates
SELECT title, release_date FROM resolved_dates
