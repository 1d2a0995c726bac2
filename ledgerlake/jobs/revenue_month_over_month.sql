WITH m AS (SELECT product_line, posting_month, sum(amt) AS revenue FROM $revenue_lines GROUP BY ALL)
SELECT a.product_line, a.posting_month, CAST(round(a.revenue, 0) AS DECIMAL(38,0)) AS revenue_vnd,
  CAST(round(b.revenue, 0) AS DECIMAL(38,0)) AS prev_revenue_vnd,
  CAST(round((a.revenue / b.revenue - 1) * 100, 2) AS DECIMAL(38,2)) AS growth_pct
FROM m a LEFT JOIN m b ON a.product_line = b.product_line
  AND b.posting_month = strftime(CAST(a.posting_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
