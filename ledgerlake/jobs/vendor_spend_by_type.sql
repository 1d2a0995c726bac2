WITH p AS (
  SELECT invoice_month, vendor_type, count(*) AS n, sum(coalesce(amount_vnd, amount)) AS spend
  FROM $silver_ap WHERE NOT _is_deleted GROUP BY ALL)
SELECT invoice_month, vendor_type, n AS num_invoices, CAST(round(spend, 0) AS DECIMAL(38,0)) AS spend_vnd,
  CAST(round(spend * 100 / nullif(sum(spend) OVER (PARTITION BY invoice_month), 0), 2) AS DECIMAL(38,2)) AS share_pct
FROM p
