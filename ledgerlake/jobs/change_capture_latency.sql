SELECT 'gl_line_changes' AS table_name, CAST(make_timestamp(__ts_ms * 1000) AS DATE) AS event_date, count(*) AS num_events,
  avg(lat) AS avg_latency_ms, max(lat) AS max_latency_ms, count(*) FILTER (WHERE lat > 3600000) AS late_events
FROM (SELECT *, epoch_ms(kafka_timestamp) - __ts_ms AS lat FROM gl_line_changes
      QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1) GROUP BY ALL
UNION ALL
SELECT 'txn_header_changes' AS table_name, CAST(make_timestamp(__ts_ms * 1000) AS DATE) AS event_date, count(*) AS num_events,
  avg(lat) AS avg_latency_ms, max(lat) AS max_latency_ms, count(*) FILTER (WHERE lat > 3600000) AS late_events
FROM (SELECT *, epoch_ms(kafka_timestamp) - __ts_ms AS lat FROM txn_header_changes
      QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1) GROUP BY ALL
UNION ALL
SELECT 'receivable_changes' AS table_name, CAST(make_timestamp(__ts_ms * 1000) AS DATE) AS event_date, count(*) AS num_events,
  avg(lat) AS avg_latency_ms, max(lat) AS max_latency_ms, count(*) FILTER (WHERE lat > 3600000) AS late_events
FROM (SELECT *, epoch_ms(kafka_timestamp) - __ts_ms AS lat FROM receivable_changes
      QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1) GROUP BY ALL
UNION ALL
SELECT 'payable_changes' AS table_name, CAST(make_timestamp(__ts_ms * 1000) AS DATE) AS event_date, count(*) AS num_events,
  avg(lat) AS avg_latency_ms, max(lat) AS max_latency_ms, count(*) FILTER (WHERE lat > 3600000) AS late_events
FROM (SELECT *, epoch_ms(kafka_timestamp) - __ts_ms AS lat FROM payable_changes
      QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1) GROUP BY ALL
UNION ALL
SELECT 'customer_changes' AS table_name, CAST(make_timestamp(__ts_ms * 1000) AS DATE) AS event_date, count(*) AS num_events,
  avg(lat) AS avg_latency_ms, max(lat) AS max_latency_ms, count(*) FILTER (WHERE lat > 3600000) AS late_events
FROM (SELECT *, epoch_ms(kafka_timestamp) - __ts_ms AS lat FROM customer_changes
      QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1) GROUP BY ALL
UNION ALL
SELECT 'vendor_changes' AS table_name, CAST(make_timestamp(__ts_ms * 1000) AS DATE) AS event_date, count(*) AS num_events,
  avg(lat) AS avg_latency_ms, max(lat) AS max_latency_ms, count(*) FILTER (WHERE lat > 3600000) AS late_events
FROM (SELECT *, epoch_ms(kafka_timestamp) - __ts_ms AS lat FROM vendor_changes
      QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1) GROUP BY ALL
