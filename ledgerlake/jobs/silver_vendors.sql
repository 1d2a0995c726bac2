SELECT vendor_id, vendor_name, vendor_type, tax_code, phone, email, country, bank_account,
  payment_terms, is_active, created_at, _is_deleted
FROM $silver_vendors
