SELECT * FROM $error_rates
