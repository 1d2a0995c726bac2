WITH lg AS (
  SELECT l.vendor_id, sum(CASE WHEN l.debit_credit = 'C' THEN CAST(l.amount AS DECIMAL(18,2))
                               WHEN l.debit_credit = 'D' THEN -CAST(l.amount AS DECIMAL(18,2)) END) AS lb
  FROM $remaining_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id
  WHERE l.account_id = '331' AND l.vendor_id IS NOT NULL GROUP BY 1),
sl AS (SELECT vendor_id, sum(amount - coalesce(paid_amount, 0)) AS sb FROM $remaining_ap_dec
       WHERE vendor_id IS NOT NULL GROUP BY 1)
SELECT coalesce(lg.vendor_id, sl.vendor_id) AS vendor_id,
  CAST(coalesce(lb, 0) AS DECIMAL(38,2)) AS ledger_balance, CAST(coalesce(sb, 0) AS DECIMAL(38,2)) AS subledger_balance,
  CAST(coalesce(lb, 0) - coalesce(sb, 0) AS DECIMAL(38,2)) AS difference
FROM lg FULL OUTER JOIN sl ON lg.vendor_id = sl.vendor_id
