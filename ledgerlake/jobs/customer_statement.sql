WITH m AS (
  SELECT customer_id, invoice_month, count(*) AS num_invoices, CAST(sum(amount) AS DECIMAL(38,2)) AS invoiced,
    CAST(sum(coalesce(paid_amount, 0)) AS DECIMAL(38,2)) AS paid
  FROM $remaining_ar_dec WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(invoiced - paid AS DECIMAL(38,2)) AS month_outstanding,
  CAST(sum(invoiced - paid) OVER (PARTITION BY customer_id ORDER BY invoice_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_outstanding
FROM m
