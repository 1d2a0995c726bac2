WITH b AS (
  SELECT h.company_code, h.fiscal_year, l.account_id,
    sum(CASE l.debit_credit WHEN 'C' THEN 1 WHEN 'D' THEN -1 ELSE 0 END
      * coalesce(CAST(l.amount_vnd AS DECIMAL(18,2)), CAST(l.amount AS DECIMAL(18,2)))) AS balance
  FROM $remaining_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id
  WHERE make_date(h.fiscal_year, 12, 31) <= $as_of
    AND l.account_id IN (SELECT account_id FROM chart_of_accounts WHERE account_type IN ('REVENUE', 'EXPENSE'))
  GROUP BY ALL)
SELECT company_code, fiscal_year, account_id, CASE WHEN balance > 0 THEN 'D' ELSE 'C' END AS debit_credit, abs(balance) AS amount
FROM b WHERE balance <> 0
UNION ALL
SELECT company_code, fiscal_year, '421', CASE WHEN sum(balance) > 0 THEN 'C' ELSE 'D' END, abs(sum(balance))
FROM b GROUP BY company_code, fiscal_year HAVING sum(balance) <> 0
