WITH b AS (
  SELECT (SELECT count(*) FROM txn_header_changes) + (SELECT count(*) FROM gl_line_changes)
       + (SELECT count(*) FROM receivable_changes) + (SELECT count(*) FROM payable_changes) AS bronze_rows),
c AS (SELECT sum(s) AS s, sum(q) AS q FROM $routing_counts)
SELECT CAST(bronze_rows AS BIGINT) AS bronze_rows, CAST(s AS BIGINT) AS silver_rows, CAST(q AS BIGINT) AS quarantine_rows,
  CASE WHEN s + q = 0 THEN 100.0 ELSE round(s * 100.0 / (s + q), 2) END AS dq_pass_rate
FROM b, c
