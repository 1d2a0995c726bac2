SELECT ar_id, customer_id, due_date, CAST($as_of - due_date AS INTEGER) AS overdue_days,
  CAST(amount - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS outstanding_amount,
  CASE WHEN $as_of - due_date <= 0 THEN 'CURRENT' WHEN $as_of - due_date <= 30 THEN '1_30_DAYS'
       WHEN $as_of - due_date <= 60 THEN '31_60_DAYS' WHEN $as_of - due_date <= 90 THEN '61_90_DAYS'
       ELSE 'OVER_90_DAYS' END AS aging_bucket
FROM $remaining_ar_dec WHERE status IN ('OPEN', 'PARTIAL', 'OVERDUE', 'DISPUTED')
