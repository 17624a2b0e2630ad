-- uses: measures_long
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_disc(value, 0.25) AS p25, quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.75) AS p75,
       max(value) AS max
FROM measures_long GROUP BY measure ORDER BY measure
