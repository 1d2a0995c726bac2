SELECT r.ar_id, c.payment_terms, t.term_days, r.invoice_date, r.due_date,
  r.invoice_date + t.term_days AS expected_due_date, r.due_date = r.invoice_date + t.term_days AS due_date_matches
FROM $remaining_ar_dec r
LEFT JOIN $remaining_customers c ON r.customer_id = c.customer_id
CROSS JOIN LATERAL (SELECT CAST(CASE c.payment_terms WHEN 'NET15' THEN 15 WHEN 'NET30' THEN 30 WHEN 'NET45' THEN 45
    WHEN 'NET60' THEN 60 WHEN 'NET90' THEN 90 WHEN 'IMMEDIATE' THEN 0 ELSE 30 END AS INTEGER) AS term_days) t
