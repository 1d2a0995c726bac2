SELECT silver_rows + quarantine_rows AS total_rows, error_rate_pct AS overall_rate_pct,
  CAST($threshold_pct AS DOUBLE) AS threshold_pct, error_rate_pct <= $threshold_pct AS passed
FROM $error_rates WHERE table_name = 'TOTAL'
