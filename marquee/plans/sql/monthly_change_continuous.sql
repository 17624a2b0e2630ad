-- uses: monthly_revenue
SELECT year, month, total_revenue,
       lag(total_revenue) OVER (ORDER BY year, month) AS prev_month_revenue,
       total_revenue - lag(total_revenue) OVER (ORDER BY year, month) AS revenue_change
FROM monthly_revenue ORDER BY year, month
