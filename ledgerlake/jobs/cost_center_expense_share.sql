WITH e AS (
  SELECT h.company_code, h.fiscal_year, l.cost_center, sum(coalesce(l.amount_vnd, l.amount)) AS expense
  FROM $clean_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id
  WHERE l.account_id LIKE '6%' AND l.debit_credit = 'D' GROUP BY ALL)
SELECT company_code, fiscal_year, cost_center, CAST(round(expense, 0) AS DECIMAL(38,0)) AS expense_vnd,
  CAST(round(expense * 100 / sum(expense) OVER (PARTITION BY company_code, fiscal_year), 2) AS DECIMAL(38,2)) AS share_pct,
  CAST(row_number() OVER (PARTITION BY company_code, fiscal_year ORDER BY expense DESC, cost_center) AS INTEGER) AS rank
FROM e
