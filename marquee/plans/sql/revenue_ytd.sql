-- uses: monthly_revenue
SELECT year, month, total_revenue,
       sum(total_revenue) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM monthly_revenue ORDER BY year, month
