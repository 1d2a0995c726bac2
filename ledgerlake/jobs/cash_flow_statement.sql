WITH v AS (
  SELECT l.txn_id, h.company_code, strftime(h.posting_date, '%Y-%m') AS month, coalesce(l.account_id, '') AS a,
    CASE l.debit_credit WHEN 'C' THEN 1 WHEN 'D' THEN -1 ELSE 0 END
      * coalesce(CAST(l.amount_vnd AS DECIMAL(18,2)), CAST(l.amount AS DECIMAL(18,2))) AS v
  FROM $remaining_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id),
p AS (
  SELECT company_code, month,
    coalesce(sum(v) FILTER (WHERE a LIKE '131%'), 0) AS customers, coalesce(sum(v) FILTER (WHERE a LIKE '331%'), 0) AS suppliers,
    coalesce(sum(v) FILTER (WHERE a LIKE '334%'), 0) AS employees, coalesce(sum(v) FILTER (WHERE a LIKE '333%'), 0) AS taxes,
    coalesce(sum(-v) FILTER (WHERE regexp_matches(a, '^11[12]')), 0) AS net_cash
  FROM v WHERE txn_id IN (SELECT txn_id FROM v WHERE regexp_matches(a, '^11[12]')) GROUP BY ALL)
SELECT company_code, month, sum(net_cash) OVER w - net_cash AS opening_cash, customers, suppliers, employees, taxes,
  net_cash - customers - suppliers - employees - taxes AS other, net_cash, sum(net_cash) OVER w AS closing_cash
FROM p WINDOW w AS (PARTITION BY company_code ORDER BY month)
