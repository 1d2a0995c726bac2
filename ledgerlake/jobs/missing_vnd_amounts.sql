WITH missing AS (
  SELECT l.gl_id, h.currency, h.posting_date, l.amount
  FROM $remaining_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id WHERE l.amount_vnd IS NULL),
rated AS (
  SELECT m.*, r.snapshot_at AS rate_time, CASE m.currency WHEN 'VND' THEN 1.0 ELSE r.vnd_per_unit END AS rate
  FROM missing m ASOF LEFT JOIN (SELECT * FROM $fx_cross WHERE currency <> 'VND') r
    ON m.currency = r.currency AND CAST(m.posting_date AS TIMESTAMP) + INTERVAL '1 day' > r.snapshot_at)
SELECT gl_id, currency, posting_date, amount, CAST(rate AS DOUBLE) AS rate, rate_time,
  CAST(round(CAST(amount AS DECIMAL(18,4)) * CAST(rate AS DECIMAL(20,10)), 2) AS DOUBLE) AS amount_vnd
FROM rated
