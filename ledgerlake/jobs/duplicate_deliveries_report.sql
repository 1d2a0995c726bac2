SELECT 'gl_line_changes' AS table_name, count(*) AS total_rows,
  count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS distinct_events,
  count(*) - count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS repeated_rows,
  count(DISTINCT gl_id) AS keys FROM gl_line_changes
UNION ALL
SELECT 'txn_header_changes' AS table_name, count(*) AS total_rows,
  count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS distinct_events,
  count(*) - count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS repeated_rows,
  count(DISTINCT txn_id) AS keys FROM txn_header_changes
UNION ALL
SELECT 'receivable_changes' AS table_name, count(*) AS total_rows,
  count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS distinct_events,
  count(*) - count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS repeated_rows,
  count(DISTINCT ar_id) AS keys FROM receivable_changes
UNION ALL
SELECT 'payable_changes' AS table_name, count(*) AS total_rows,
  count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS distinct_events,
  count(*) - count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS repeated_rows,
  count(DISTINCT ap_id) AS keys FROM payable_changes
UNION ALL
SELECT 'customer_changes' AS table_name, count(*) AS total_rows,
  count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS distinct_events,
  count(*) - count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS repeated_rows,
  count(DISTINCT customer_id) AS keys FROM customer_changes
UNION ALL
SELECT 'vendor_changes' AS table_name, count(*) AS total_rows,
  count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS distinct_events,
  count(*) - count(DISTINCT CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR)) AS repeated_rows,
  count(DISTINCT vendor_id) AS keys FROM vendor_changes
