WITH rev AS (
  SELECT company_code, fiscal_year, customer_id, sum(amt) AS revenue FROM $revenue_lines
  WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT company_code, fiscal_year, CAST(rnk AS INTEGER) AS rank, customer_id,
  CAST(round(revenue, 0) AS DECIMAL(38,0)) AS revenue_vnd
FROM (SELECT *, row_number() OVER (PARTITION BY company_code, fiscal_year ORDER BY revenue DESC, customer_id) AS rnk FROM rev)
WHERE rnk <= 10
