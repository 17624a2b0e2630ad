-- uses: monthly_revenue
SELECT m.year, m.month, m.total_revenue, p.total_revenue AS prev_period_revenue,
       CASE WHEN p.total_revenue IS NULL OR p.total_revenue = 0 THEN NULL
            ELSE 100.0 * (m.total_revenue - p.total_revenue) / p.total_revenue END AS growth_pct
FROM monthly_revenue m LEFT JOIN monthly_revenue p
  ON p.year * 12 + p.month = m.year * 12 + m.month - 1
ORDER BY m.year, m.month
