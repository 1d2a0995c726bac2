WITH ends AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('month', make_timestamp(min(__ts_ms) * 1000)) FROM receivable_changes),
    CAST($as_of AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m),
s AS (
  SELECT m, ar_id, $is_del AS gone, status, DATE '1970-01-01' + due_date AS due,
    CAST(amount AS DECIMAL(18,2)) - coalesce(CAST(paid_amount AS DECIMAL(18,2)), 0) AS outstanding
  FROM ends JOIN receivable_changes r ON make_timestamp(r.__ts_ms * 1000) < ends.m + INTERVAL 1 MONTH
  WHERE ar_id IS NOT NULL AND last_day(m) <= $as_of
  QUALIFY row_number() OVER (PARTITION BY m, ar_id ORDER BY __ts_ms DESC, kafka_offset DESC, kafka_partition DESC) = 1),
o AS (
  SELECT *, CASE WHEN last_day(m) - due <= 0 THEN 'CURRENT' WHEN last_day(m) - due <= 30 THEN '1_30_DAYS'
    WHEN last_day(m) - due <= 60 THEN '31_60_DAYS' WHEN last_day(m) - due <= 90 THEN '61_90_DAYS' ELSE 'OVER_90_DAYS' END AS bucket
  FROM s WHERE NOT gone AND status IN ('OPEN', 'PARTIAL', 'OVERDUE', 'DISPUTED'))
SELECT strftime(a.m, '%Y-%m') AS month, a.bucket AS from_bucket, coalesce(b.bucket, 'SETTLED') AS to_bucket,
  count(*) AS num_items, sum(a.outstanding) AS outstanding
FROM o a LEFT JOIN o b ON b.ar_id = a.ar_id AND b.m = a.m + INTERVAL 1 MONTH
WHERE last_day(CAST(a.m + INTERVAL 1 MONTH AS DATE)) <= $as_of GROUP BY ALL
