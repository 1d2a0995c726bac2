WITH m AS (
  SELECT l.account_id, h.company_code, h.fiscal_year, h.fiscal_period,
    sum(CASE WHEN l.debit_credit = 'D' THEN coalesce(CAST(l.amount_vnd AS DECIMAL(18,2)), CAST(l.amount AS DECIMAL(18,2)))
             WHEN l.debit_credit = 'C' THEN -coalesce(CAST(l.amount_vnd AS DECIMAL(18,2)), CAST(l.amount AS DECIMAL(18,2))) ELSE 0 END) AS movement
  FROM $remaining_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id
  GROUP BY ALL),
o AS (
  SELECT *, coalesce(sum(movement) OVER (PARTITION BY account_id, company_code,
    CASE WHEN left(account_id, 1) IN ('5', '6', '7', '8') THEN fiscal_year END ORDER BY fiscal_year, fiscal_period
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening
  FROM m)
SELECT account_id, company_code, fiscal_year, fiscal_period,
  CAST(round(opening, 0) AS DECIMAL(38,0)) AS opening_vnd, CAST(round(movement, 0) AS DECIMAL(38,0)) AS movement_vnd,
  CAST(round(opening + movement, 0) AS DECIMAL(38,0)) AS closing_vnd
FROM o
