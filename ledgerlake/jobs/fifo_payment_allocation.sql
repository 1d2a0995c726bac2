WITH cash AS (
  SELECT l.customer_id, sum(CAST(l.amount AS DECIMAL(18,2))) AS p
  FROM $remaining_lines l JOIN (SELECT txn_id FROM $posted_headers WHERE doc_type = 'DZ') h ON l.txn_id = h.txn_id
  WHERE l.account_id = '131' AND l.debit_credit = 'C' AND l.customer_id IS NOT NULL GROUP BY 1),
items AS (
  SELECT ar_id, customer_id, invoice_date,
    CAST(greatest(amount - coalesce(paid_amount, 0), 0) AS DECIMAL(38,2)) AS open_before
  FROM $remaining_ar_dec WHERE status <> 'PAID'),
o AS (
  SELECT *, coalesce(sum(open_before) OVER (PARTITION BY customer_id ORDER BY invoice_date, ar_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM items),
a AS (
  SELECT o.*, least(open_before, greatest(coalesce(c.p, 0) - prior, 0)) AS alloc
  FROM o LEFT JOIN cash c ON o.customer_id = c.customer_id)
SELECT ar_id, customer_id, open_before, CAST(alloc AS DECIMAL(38,2)) AS allocated,
  CAST(open_before - alloc AS DECIMAL(38,2)) AS open_after
FROM a
