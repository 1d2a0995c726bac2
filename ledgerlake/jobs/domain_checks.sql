SELECT 'fiscal_period' AS "check", txn_id AS row_key, CAST(fiscal_period AS VARCHAR) AS bad_value
FROM $remaining_headers WHERE fiscal_period IS NULL OR fiscal_period NOT BETWEEN 1 AND 16
UNION ALL
SELECT 'debit_credit', CAST(gl_id AS VARCHAR), debit_credit
FROM $remaining_lines WHERE debit_credit IS NULL OR debit_credit NOT IN ('D', 'C')
