WITH e AS (
  SELECT customer_id, sum(amount - coalesce(paid_amount, 0)) AS x FROM $remaining_ar_dec
  WHERE status <> 'PAID' GROUP BY 1),
c AS (SELECT customer_id, CAST(credit_limit AS DECIMAL(18,2)) AS credit_limit FROM $remaining_customers)
SELECT c.customer_id, c.credit_limit, CAST(coalesce(e.x, 0) AS DECIMAL(38,2)) AS open_exposure,
  CAST(CASE WHEN c.credit_limit IS NULL OR c.credit_limit = 0 THEN NULL
            ELSE round(coalesce(e.x, 0) * 100 / c.credit_limit, 2) END AS DECIMAL(38,2)) AS utilization_pct,
  coalesce(c.credit_limit IS NOT NULL AND coalesce(e.x, 0) > c.credit_limit, false) AS over_limit
FROM c LEFT JOIN e ON c.customer_id = e.customer_id
