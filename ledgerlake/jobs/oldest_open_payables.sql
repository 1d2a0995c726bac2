SELECT CAST(row_number() OVER (ORDER BY due_date, ap_id) AS INTEGER) AS rank, ap_id, vendor_id,
  invoice_no, due_date, currency, CAST(amount - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS remaining
FROM $remaining_ap_dec WHERE status IN ('OPEN', 'PARTIAL')
QUALIFY row_number() OVER (ORDER BY due_date, ap_id) <= $k
