WITH pay AS (
  SELECT reference, sum(CAST(total_debit AS DECIMAL(18,2))) AS total, max(DATE '1970-01-01' + posting_date) AS last_payment
  FROM $remaining_headers
  WHERE doc_type = 'KZ' AND status = 'POSTED' AND reference IS NOT NULL AND total_debit IS NOT NULL
    AND CAST(total_debit AS DECIMAL(18,2)) > 0 AND DATE '1970-01-01' + posting_date <= $as_of
  GROUP BY reference),
items AS (
  SELECT * FROM $remaining_ap_dec
  WHERE invoice_no IN (SELECT invoice_no FROM $remaining_ap_dec WHERE invoice_no IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
    AND amount - coalesce(paid_amount, 0) > 0)
SELECT i.ap_id, i.invoice_no, i.paid_amount AS old_paid_amount, CAST(p.total AS DECIMAL(38,2)) AS payments_total,
  CAST(coalesce(i.paid_amount, 0) + p.total AS DECIMAL(38,2)) AS new_paid_amount,
  CASE WHEN coalesce(i.paid_amount, 0) + p.total >= i.amount THEN 'PAID' ELSE 'PARTIAL' END AS new_status,
  CASE WHEN coalesce(i.paid_amount, 0) + p.total >= i.amount THEN p.last_payment END AS cleared_date
FROM items i JOIN pay p ON i.invoice_no = p.reference
