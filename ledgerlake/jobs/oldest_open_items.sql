SELECT CAST(row_number() OVER (ORDER BY due_date, ar_id) AS INTEGER) AS rank, ar_id, customer_id,
  invoice_no, due_date, CAST(amount - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS remaining
FROM $remaining_ar_dec WHERE status IN ('OPEN', 'PARTIAL')
QUALIFY row_number() OVER (ORDER BY due_date, ar_id) <= $k
