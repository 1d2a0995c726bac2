SELECT customer_id, customer_name, customer_type, sales_channel, payment_terms, currency,
  CAST(credit_limit AS DECIMAL(18,2)) AS credit_limit
FROM $remaining_customers WHERE is_active
