-- uses: clean_movies
WITH v AS (SELECT 'budget' AS measure, budget AS value FROM clean_movies
           UNION ALL SELECT 'revenue', revenue FROM clean_movies),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY measure)
SELECT q.measure, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON v.measure = q.measure
GROUP BY q.measure, q.q1, q.median, q.q3 ORDER BY q.measure
