WITH ins AS (
  SELECT * FROM receivable_changes WHERE ar_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ar_id ORDER BY __ts_ms, kafka_offset, kafka_partition) = 1)
SELECT ar_id, invoice_no, customer_id, CAST(amount AS DECIMAL(18,2)) AS amount FROM ins WHERE invoice_no IS NULL
UNION ALL
SELECT ar_id, invoice_no, customer_id, CAST(amount AS DECIMAL(18,2)) FROM ins WHERE invoice_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY __ts_ms, kafka_offset, ar_id) = 1
