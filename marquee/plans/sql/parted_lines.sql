-- uses: movie_lines
SELECT {part} AS part, * FROM movie_lines
