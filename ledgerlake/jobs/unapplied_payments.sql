SELECT p.txn_id, 'DZ' AS doc_type, p.reference, DATE '1970-01-01' + p.posting_date AS posting_date,
  CAST(p.total_debit AS DECIMAL(18,2)) AS amount,
  CASE WHEN h.n IS NULL THEN 'NO_MATCHING_INVOICE' ELSE 'AMBIGUOUS_INVOICE' END AS reason
FROM $remaining_headers p
LEFT JOIN (SELECT invoice_no, count(*) AS n FROM $remaining_ar_dec WHERE invoice_no IS NOT NULL GROUP BY 1) h
  ON p.reference = h.invoice_no
WHERE p.doc_type = 'DZ' AND p.status = 'POSTED' AND p.total_debit IS NOT NULL
  AND CAST(p.total_debit AS DECIMAL(18,2)) > 0 AND DATE '1970-01-01' + p.posting_date <= $as_of
  AND (h.n IS NULL OR h.n > 1)
UNION ALL
SELECT p.txn_id, 'KZ' AS doc_type, p.reference, DATE '1970-01-01' + p.posting_date AS posting_date,
  CAST(p.total_debit AS DECIMAL(18,2)) AS amount,
  CASE WHEN h.n IS NULL THEN 'NO_MATCHING_INVOICE' ELSE 'AMBIGUOUS_INVOICE' END AS reason
FROM $remaining_headers p
LEFT JOIN (SELECT invoice_no, count(*) AS n FROM $remaining_ap_dec WHERE invoice_no IS NOT NULL GROUP BY 1) h
  ON p.reference = h.invoice_no
WHERE p.doc_type = 'KZ' AND p.status = 'POSTED' AND p.total_debit IS NOT NULL
  AND CAST(p.total_debit AS DECIMAL(18,2)) > 0 AND DATE '1970-01-01' + p.posting_date <= $as_of
  AND (h.n IS NULL OR h.n > 1)
