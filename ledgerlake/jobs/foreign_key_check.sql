WITH l AS (SELECT * FROM $remaining_lines)
SELECT gl_id, 'txn_id' AS fk, txn_id AS value FROM l
WHERE txn_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM $remaining_headers h WHERE h.txn_id = l.txn_id)
UNION ALL SELECT gl_id, 'account_id', account_id FROM l
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chart_of_accounts c WHERE c.account_id = l.account_id)
UNION ALL SELECT gl_id, 'cost_center', cost_center FROM l
WHERE cost_center IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cost_centers c WHERE c.cost_center_id = l.cost_center)
UNION ALL SELECT gl_id, 'customer_id', customer_id FROM l
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM $remaining_customers c WHERE c.customer_id = l.customer_id)
UNION ALL SELECT gl_id, 'vendor_id', vendor_id FROM l
WHERE vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM $remaining_vendors v WHERE v.vendor_id = l.vendor_id)
