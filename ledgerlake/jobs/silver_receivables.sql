SELECT ar_id, txn_id, customer_id, invoice_no, invoice_date, due_date, amount, amount_vnd,
  paid_amount, overdue_days, status, sales_channel, outstanding_amount, outstanding_vnd, aging_bucket,
  invoice_month, _is_deleted
FROM $silver_ar
