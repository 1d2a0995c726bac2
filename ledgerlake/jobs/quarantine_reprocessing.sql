WITH h AS (
  SELECT 'transactions' AS source_table, kafka_partition, kafka_offset, txn_id AS record_id, _error_type AS old_error_type,
    CASE WHEN f_neg THEN 'NEGATIVE_AMOUNT' WHEN f_status THEN 'INVALID_STATUS' WHEN f_id THEN 'NULL_TXN_ID'
         WHEN f_co THEN 'NULL_COMPANY_CODE' WHEN f_cur THEN 'INVALID_CURRENCY' WHEN f_zero THEN 'AMOUNT_ZERO'
         WHEN posting_date > $recheck_date THEN 'FUTURE_POSTING_DATE'
         WHEN (f_neg OR f_status OR f_id OR f_co OR f_cur OR f_zero OR posting_date > $recheck_date) IS NULL THEN 'UNKNOWN'
    END AS new_error_type
  FROM $quarantined_headers),
l AS (
  SELECT 'general_ledger', kafka_partition, kafka_offset, CAST(gl_id AS VARCHAR), _error_type,
    CASE WHEN f_neg THEN 'NEGATIVE_AMOUNT' WHEN f_cc AND NOT exempt THEN 'MISSING_COST_CENTER' WHEN f_zero THEN 'AMOUNT_ZERO'
         WHEN (f_neg OR (f_cc AND NOT exempt) OR f_zero) IS NULL THEN 'UNKNOWN' END
  FROM (SELECT q.*, q.account_id IS NOT NULL AND q.account_id IN (
          SELECT account_id FROM chart_of_accounts WHERE account_id IS NOT NULL AND NOT allows_cost_center) AS exempt
        FROM $quarantined_lines q)),
ar AS (
  SELECT 'accounts_receivable', kafka_partition, kafka_offset, CAST(ar_id AS VARCHAR), _error_type,
    CASE WHEN f_paid THEN 'PAID_EXCEEDS_AMOUNT' WHEN invoice_date > $recheck_date THEN 'FUTURE_INVOICE_DATE'
         WHEN f_partner THEN 'NULL_CUSTOMER_ID' WHEN f_neg THEN 'NEGATIVE_AMOUNT' WHEN f_status THEN 'INVALID_STATUS'
         WHEN (f_paid OR f_partner OR f_neg OR f_status OR invoice_date > $recheck_date) IS NULL THEN 'UNKNOWN' END
  FROM $quarantined_ar),
ap AS (
  SELECT 'accounts_payable', kafka_partition, kafka_offset, CAST(ap_id AS VARCHAR), _error_type,
    CASE WHEN f_partner THEN 'NULL_VENDOR_ID' WHEN f_paid THEN 'PAID_EXCEEDS_AMOUNT'
         WHEN invoice_date > $recheck_date THEN 'FUTURE_INVOICE_DATE' WHEN f_neg THEN 'NEGATIVE_AMOUNT'
         WHEN f_status THEN 'INVALID_STATUS'
         WHEN (f_paid OR f_partner OR f_neg OR f_status OR invoice_date > $recheck_date) IS NULL THEN 'UNKNOWN' END
  FROM $quarantined_ap)
SELECT source_table, kafka_partition, kafka_offset, record_id, old_error_type, new_error_type IS NULL AS released, new_error_type
FROM (SELECT * FROM h UNION ALL SELECT * FROM l UNION ALL SELECT * FROM ar UNION ALL SELECT * FROM ap)
