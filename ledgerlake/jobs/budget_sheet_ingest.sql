SELECT budget_id, fiscal_year, month, cost_center, account_code, budget_amount, currency, status,
  updated_date, 1 AS version, 'GOOGLE_SHEETS_REAL_API' AS source
FROM $budget_parsed
