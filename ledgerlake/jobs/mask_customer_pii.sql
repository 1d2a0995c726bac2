SELECT sha256(customer_id || '-' || '$salt') AS customer_id, customer_name,
  regexp_replace(email, '(?s)^([^@])[^@]*(@.*)$$', '\1**\2') AS email,
  CASE WHEN phone IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(phone) + 1),
    lambda i: CASE WHEN regexp_full_match(substr(phone, i, 4), '[0-9]{4}') THEN '*' ELSE substr(phone, i, 1) END), '') END AS phone,
  CASE WHEN tax_code IS NULL THEN NULL ELSE substr(tax_code, 1, 4) || repeat('*', greatest(length(tax_code) - 4, 0)) END AS tax_code,
  province, _is_deleted
FROM $silver_customers
