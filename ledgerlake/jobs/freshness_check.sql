WITH t AS (
  SELECT 'bronze' AS layer, 'bronze_messages' AS table_name, 5 AS limit_minutes, max(ingested_at) AS newest FROM bronze_messages
  UNION ALL SELECT 'silver', 'txn_header_changes', 20, max(kafka_timestamp) FROM txn_header_changes
  UNION ALL SELECT 'silver', 'gl_line_changes', 20, max(kafka_timestamp) FROM gl_line_changes),
r AS (
  SELECT layer, table_name,
    CASE WHEN newest IS NULL THEN -1.0 ELSE round((epoch_us($now) - epoch_us(newest)) / 60000000.0, 1) END AS lag_minutes,
    CAST(limit_minutes AS INTEGER) AS limit_minutes,
    CASE WHEN newest IS NULL THEN 'NO_DATA'
         WHEN round((epoch_us($now) - epoch_us(newest)) / 60000000.0, 1) <= limit_minutes THEN 'OK'
         ELSE 'SLA_BREACH' END AS status
  FROM t)
SELECT *, (SELECT bool_and(status = 'OK') FROM r) AS all_ok FROM r
