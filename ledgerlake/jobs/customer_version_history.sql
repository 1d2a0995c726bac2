WITH ev AS (
  SELECT * FROM customer_changes QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, make_timestamp(__ts_ms * 1000) AS valid_from,
  make_timestamp(lead(__ts_ms) OVER w * 1000) AS valid_to, lead(__ts_ms) OVER w IS NULL AS is_current,
  $is_del AS is_deleted, CAST(credit_limit AS DECIMAL(18,2)) AS credit_limit, email, is_active
FROM ev WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY __ts_ms, kafka_offset, kafka_partition)
