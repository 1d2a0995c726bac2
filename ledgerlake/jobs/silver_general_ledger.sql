SELECT gl_id, txn_id, line_item, account_id, debit_credit, amount, amount_vnd, cost_center,
  customer_id, vendor_id, created_at, created_month,
  CASE WHEN _is_deleted THEN NULL ELSE is_clean END AS dq_is_clean, _cdc_op, _is_deleted
FROM $silver_lines
