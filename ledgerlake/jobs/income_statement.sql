WITH v AS (
  SELECT h.company_code, h.fiscal_year, h.fiscal_period, l.account_id AS a,
    CASE l.debit_credit WHEN 'C' THEN 1 WHEN 'D' THEN -1 ELSE 0 END
      * coalesce(CAST(l.amount_vnd AS DECIMAL(18,2)), CAST(l.amount AS DECIMAL(18,2))) AS v
  FROM $remaining_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id),
p AS (
  SELECT company_code, fiscal_year, fiscal_period,
    CAST(coalesce(sum(v) FILTER (WHERE regexp_matches(a, '^(511|512|521)')), 0) AS DECIMAL(38,2)) AS net_revenue,
    CAST(coalesce(sum(v) FILTER (WHERE regexp_matches(a, '^(61|62|632)')), 0) AS DECIMAL(38,2)) AS cost_of_sales,
    CAST(coalesce(sum(v) FILTER (WHERE regexp_matches(a, '^(641|642)')), 0) AS DECIMAL(38,2)) AS operating_expense,
    CAST(coalesce(sum(v) FILTER (WHERE regexp_matches(a, '^(515|635)')), 0) AS DECIMAL(38,2)) AS financial_result,
    CAST(coalesce(sum(v) FILTER (WHERE regexp_matches(a, '^(711|811)')), 0) AS DECIMAL(38,2)) AS other_result
  FROM v WHERE regexp_matches(a, '^(511|512|521|61|62|632|641|642|515|635|711|811)') GROUP BY ALL)
SELECT company_code, fiscal_year, fiscal_period, net_revenue, cost_of_sales, net_revenue + cost_of_sales AS gross_profit,
  operating_expense, financial_result, other_result,
  net_revenue + cost_of_sales + operating_expense + financial_result + other_result AS profit_before_tax
FROM p
