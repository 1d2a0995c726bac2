SELECT txn_id, count(*) AS num_lines,
  CAST(coalesce(sum(amount) FILTER (WHERE debit_credit = 'D'), 0) AS DECIMAL(38,2)) AS debit_total,
  CAST(coalesce(sum(amount) FILTER (WHERE debit_credit = 'C'), 0) AS DECIMAL(38,2)) AS credit_total,
  abs(coalesce(sum(amount) FILTER (WHERE debit_credit = 'D'), 0)
    - coalesce(sum(amount) FILTER (WHERE debit_credit = 'C'), 0)) < 0.01 AS balanced
FROM (SELECT txn_id, debit_credit, CAST(amount AS DECIMAL(18,2)) AS amount FROM $remaining_lines)
GROUP BY txn_id
