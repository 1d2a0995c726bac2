WITH RECURSIVE m AS (
  SELECT h.company_code, strftime(h.posting_date, '%Y-%m') AS vat_month,
    CAST(coalesce(sum(CASE l.debit_credit WHEN 'C' THEN 1 WHEN 'D' THEN -1 ELSE 0 END * amt)
      FILTER (WHERE l.account_id LIKE '3331%'), 0) AS DECIMAL(38,2)) AS output_vat,
    CAST(coalesce(sum(CASE l.debit_credit WHEN 'D' THEN 1 WHEN 'C' THEN -1 ELSE 0 END * amt)
      FILTER (WHERE l.account_id LIKE '1331%'), 0) AS DECIMAL(38,2)) AS input_vat
  FROM (SELECT *, coalesce(CAST(amount_vnd AS DECIMAL(18,2)), CAST(amount AS DECIMAL(18,2))) AS amt FROM $remaining_lines) l
  JOIN $posted_headers h ON l.txn_id = h.txn_id
  WHERE l.account_id LIKE '3331%' OR l.account_id LIKE '1331%' GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY company_code ORDER BY vat_month) AS i FROM m),
r AS (
  SELECT *, CAST(0 AS DECIMAL(38,2)) AS brought, CAST(greatest(input_vat - output_vat, 0) AS DECIMAL(38,2)) AS carried
  FROM n WHERE i = 1
  UNION ALL
  SELECT n.*, r.carried, CAST(greatest(n.input_vat + r.carried - n.output_vat, 0) AS DECIMAL(38,2))
  FROM n JOIN r ON n.company_code = r.company_code AND n.i = r.i + 1)
SELECT company_code, vat_month, output_vat, input_vat, brought AS credit_brought_forward,
  CAST(greatest(output_vat - input_vat - brought, 0) AS DECIMAL(38,2)) AS vat_payable, carried AS credit_carried_forward
FROM r
