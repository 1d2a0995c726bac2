WITH v AS (
  SELECT h.company_code, date_trunc('month', h.posting_date)::DATE AS m, coalesce(c.account_type, '?') AS t,
    CASE l.debit_credit WHEN 'D' THEN 1 WHEN 'C' THEN -1 ELSE 0 END
      * coalesce(CAST(l.amount_vnd AS DECIMAL(18,2)), CAST(l.amount AS DECIMAL(18,2))) AS v
  FROM $remaining_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id
  LEFT JOIN chart_of_accounts c ON c.account_id = l.account_id),
months AS (SELECT company_code, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM v GROUP BY company_code),
b AS (
  SELECT months.company_code, strftime(months.m, '%Y-%m') AS month,
    coalesce(sum(v) FILTER (WHERE t = 'ASSET'), 0) AS assets,
    coalesce(sum(v) FILTER (WHERE t NOT IN ('ASSET', 'LIABILITY', 'EQUITY', 'REVENUE', 'EXPENSE')), 0) AS unclassified,
    coalesce(sum(-v) FILTER (WHERE t = 'LIABILITY'), 0) AS liabilities,
    coalesce(sum(-v) FILTER (WHERE t = 'EQUITY'), 0) AS equity,
    coalesce(sum(-v) FILTER (WHERE t IN ('REVENUE', 'EXPENSE')), 0) AS accumulated_profit
  FROM months JOIN v ON v.company_code = months.company_code AND v.m <= months.m GROUP BY ALL)
SELECT *, assets + unclassified - liabilities - equity - accumulated_profit AS difference FROM b
