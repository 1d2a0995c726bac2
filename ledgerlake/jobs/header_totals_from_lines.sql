WITH l AS (
  SELECT txn_id,
    CAST(coalesce(sum(amount) FILTER (WHERE debit_credit = 'D'), 0) AS DECIMAL(38,2)) AS line_debit,
    CAST(coalesce(sum(amount) FILTER (WHERE debit_credit = 'C'), 0) AS DECIMAL(38,2)) AS line_credit
  FROM (SELECT txn_id, debit_credit, CAST(amount AS DECIMAL(18,2)) AS amount FROM $remaining_lines WHERE txn_id IS NOT NULL)
  GROUP BY txn_id),
h AS (
  SELECT txn_id, CAST(total_debit AS DECIMAL(18,2)) AS header_total_debit,
    CAST(total_credit AS DECIMAL(18,2)) AS header_total_credit,
    CAST(year(DATE '1970-01-01' + posting_date) AS INTEGER) AS derived_fiscal_year,
    CAST(month(DATE '1970-01-01' + posting_date) AS INTEGER) AS derived_fiscal_period,
    fiscal_year, fiscal_period
  FROM $remaining_headers)
SELECT l.txn_id, line_debit, line_credit, header_total_debit, header_total_credit, derived_fiscal_year,
  derived_fiscal_period,
  coalesce(h.txn_id IS NOT NULL AND header_total_debit = line_debit AND header_total_credit = line_credit, false) AS totals_match,
  coalesce(derived_fiscal_year = fiscal_year AND derived_fiscal_period = fiscal_period, false) AS period_match
FROM l LEFT JOIN h ON l.txn_id = h.txn_id
