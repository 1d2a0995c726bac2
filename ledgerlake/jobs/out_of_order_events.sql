WITH ev AS (
  SELECT * FROM gl_line_changes QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1)
SELECT gl_id, kafka_partition, kafka_offset, __ts_ms AS ts_ms, p AS newest_prior_ts_ms
FROM (SELECT *, max(__ts_ms) OVER (PARTITION BY gl_id, kafka_partition ORDER BY kafka_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM ev)
WHERE p > __ts_ms
