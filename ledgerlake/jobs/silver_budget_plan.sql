SELECT budget_id, fiscal_year, month, cost_center, department, account_code, account_name,
  product_group, budget_amount, currency, approved_by, status, updated_date
FROM $budget_plan
