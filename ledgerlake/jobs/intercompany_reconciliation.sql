WITH i AS (
  SELECT item_type, invoice_no, currency, CAST(amount AS DECIMAL(18,2)) AS amount,
    CASE item_type WHEN 'AR' THEN company_code ELSE partner_company END AS creditor,
    CASE item_type WHEN 'AR' THEN partner_company ELSE company_code END AS debtor
  FROM (SELECT * FROM intercompany_changes QUALIFY row_number() OVER (
      PARTITION BY item_id ORDER BY __ts_ms DESC, kafka_offset DESC, kafka_partition DESC) = 1)
  WHERE item_id IS NOT NULL AND NOT $is_del),
ar AS (SELECT creditor, debtor, currency, invoice_no, count(*) AS n, sum(amount) AS amount FROM i WHERE item_type = 'AR' GROUP BY ALL),
ap AS (SELECT creditor, debtor, currency, invoice_no, count(*) AS n, sum(amount) AS amount FROM i WHERE item_type = 'AP' GROUP BY ALL)
SELECT coalesce(ar.creditor, ap.creditor) AS creditor_company, coalesce(ar.debtor, ap.debtor) AS debtor_company,
  coalesce(ar.currency, ap.currency) AS currency, coalesce(ar.invoice_no, ap.invoice_no) AS invoice_no,
  CASE WHEN ap.n IS NULL THEN 'MISSING_PAYABLE' WHEN ar.n IS NULL THEN 'MISSING_RECEIVABLE'
       WHEN ar.amount = ap.amount THEN 'MATCHED' ELSE 'AMOUNT_DIFFERS' END AS match_status,
  coalesce(ar.n, 0) AS num_receivables, coalesce(ap.n, 0) AS num_payables,
  CAST(coalesce(ar.amount, 0) AS DECIMAL(38,2)) AS receivable_amount, CAST(coalesce(ap.amount, 0) AS DECIMAL(38,2)) AS payable_amount,
  CAST(coalesce(ar.amount, 0) - coalesce(ap.amount, 0) AS DECIMAL(38,2)) AS difference
FROM ar FULL JOIN ap ON ar.creditor = ap.creditor AND ar.debtor = ap.debtor AND ar.currency = ap.currency
  AND ar.invoice_no = ap.invoice_no
