-- uses: movie_lines
WITH versions AS (
  SELECT TRY_CAST(l.id AS BIGINT) AS id, l.title, l.revenue, r.extracted_at
  FROM movie_lines l JOIN movies_raw r ON r.source_file = l.source_file AND r.line_no = l.line_no
  WHERE regexp_full_match(l.id, '[0-9]+') AND TRY_CAST(l.id AS BIGINT) IS NOT NULL AND l.title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(l.id AS BIGINT), r.extracted_at
                             ORDER BY l.source_file DESC, l.line_no DESC) = 1),
figures AS (
  SELECT CAST(date_trunc('week', extracted_at) AS DATE) AS week_start, id, title, revenue AS total_revenue
  FROM versions WHERE revenue >= 100000 AND extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, date_trunc('week', extracted_at) ORDER BY extracted_at DESC) = 1),
growth AS (
  SELECT *, lag(week_start) OVER w AS prev_week_start, total_revenue - lag(total_revenue) OVER w AS week_revenue
  FROM figures WINDOW w AS (PARTITION BY id ORDER BY week_start))
SELECT week_start, id, title, total_revenue, prev_week_start, week_revenue,
       rank() OVER (PARTITION BY week_start ORDER BY week_revenue DESC) AS chart_rank
FROM growth WHERE prev_week_start IS NOT NULL
