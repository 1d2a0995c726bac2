WITH items AS (
  SELECT 'AR' AS item_type, ar_id AS item_id, currency, status, paid_amount, invoice_date, cleared_date FROM $remaining_receivables
  UNION ALL SELECT 'AP', ap_id, currency, status, paid_amount, invoice_date, cleared_date FROM $remaining_payables),
settled AS (
  SELECT *, TIMESTAMP '1970-01-02' + to_days(invoice_date) AS booked_before, TIMESTAMP '1970-01-02' + to_days(cleared_date) AS settled_before
  FROM items WHERE status = 'PAID' AND cleared_date IS NOT NULL AND paid_amount > 0 AND currency IN ('USD', 'EUR', 'JPY', 'SGD')),
rated AS (
  SELECT s.*, b.vnd_per_unit AS booked_rate, c.vnd_per_unit AS settled_rate
  FROM settled s
  ASOF LEFT JOIN $fx_cross b ON s.currency = b.currency AND s.booked_before > b.snapshot_at
  ASOF LEFT JOIN $fx_cross c ON s.currency = c.currency AND s.settled_before > c.snapshot_at)
SELECT item_type, item_id, currency, paid_amount, booked_rate, settled_rate,
  CASE item_type WHEN 'AP' THEN -1 ELSE 1 END * paid_amount * (settled_rate - booked_rate) AS realised_gain
FROM rated
