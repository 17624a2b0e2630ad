-- uses: measures_long
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM measures_long GROUP BY measure ORDER BY measure
