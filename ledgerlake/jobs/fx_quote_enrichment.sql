SELECT x.snapshot_at, 'VND/' || x.currency AS currency_pair, x.currency AS quote_currency,
  x.vnd_per_unit, CAST(round(CAST(x.vnd_per_unit AS DECIMAL(28,4)) * CAST(1 - s.spread AS DECIMAL(28,10)), 2) AS DOUBLE) AS bank_buying_rate,
  CAST(round(CAST(x.vnd_per_unit AS DECIMAL(28,4)) * CAST(1 + s.spread AS DECIMAL(28,10)), 2) AS DOUBLE) AS bank_selling_rate,
  coalesce(r.ref, x.vnd_per_unit) AS sbv_reference,
  round((x.vnd_per_unit / coalesce(r.ref, x.vnd_per_unit) - 1) * 100, 4) AS deviation_pct,
  strftime(x.snapshot_at, '%Y-%m-%d') AS rate_date, strftime(x.snapshot_at, '%H:%M:%S') AS rate_time,
  CAST(year(x.snapshot_at) AS INTEGER) AS fiscal_year, CAST(month(x.snapshot_at) AS INTEGER) AS fiscal_period,
  'FX_' || x.currency || '_' || strftime(x.snapshot_at, '%Y%m%d_%H') AS kafka_key
FROM $fx_cross x
JOIN (VALUES ('USD', 0.005::DOUBLE), ('EUR', 0.008::DOUBLE), ('JPY', 0.006::DOUBLE), ('SGD', 0.010::DOUBLE)) s(currency, spread)
  ON x.currency = s.currency
LEFT JOIN (SELECT snapshot_at, currency, max(reference_vnd_per_unit) AS ref FROM fx_api_rates GROUP BY ALL) r
  ON x.snapshot_at = r.snapshot_at AND x.currency = r.currency
