SELECT customer_id, customer_name, customer_type, tax_code, phone, email, province, sales_region,
  sales_channel, credit_limit, payment_terms, is_active, created_at, _is_deleted
FROM $silver_customers
