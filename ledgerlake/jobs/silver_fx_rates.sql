SELECT currency, rate_vnd, effective_date, fetched_at FROM $fx_current
