SELECT txn_id, doc_number, doc_type, company_code, fiscal_year, fiscal_period, posting_date,
  document_date, currency, exchange_rate, total_debit, total_credit, status, _updated_at, posting_month,
  _cdc_op, _cdc_ts_ms, _is_deleted
FROM $silver_headers
