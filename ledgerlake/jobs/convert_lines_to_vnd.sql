SELECT l.gl_id, h.currency, coalesce(r.rate, 1.0) AS rate, l.amount,
  CAST(round(CAST(l.amount AS DECIMAL(28,4)) * CAST(coalesce(r.rate, 1.0) AS DECIMAL(28,10)), 2) AS DOUBLE) AS amount_vnd_calc
FROM $remaining_lines l
LEFT JOIN (SELECT txn_id, currency FROM $remaining_headers) h ON l.txn_id = h.txn_id
LEFT JOIN (SELECT currency, rate_vnd AS rate FROM $fx_current UNION ALL SELECT 'VND', 1.0) r ON h.currency = r.currency
