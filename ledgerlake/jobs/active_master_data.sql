SELECT 'VENDOR' AS entity_type, vendor_id AS entity_id, vendor_name AS entity_name, vendor_type AS entity_class,
  payment_terms, currency, NULL::VARCHAR AS normal_balance, NULL::BOOLEAN AS allows_cost_center,
  NULL::BOOLEAN AS requires_partner, NULL::VARCHAR AS plant_id
FROM $remaining_vendors WHERE is_active
UNION ALL SELECT 'ACCOUNT', account_id, account_name, account_type, NULL, NULL, normal_balance, allows_cost_center,
  requires_partner, NULL FROM chart_of_accounts WHERE is_active
UNION ALL SELECT 'COST_CENTER', cost_center_id, cost_center_name, cc_type, NULL, NULL, NULL, NULL, NULL, plant_id
FROM cost_centers WHERE is_active
