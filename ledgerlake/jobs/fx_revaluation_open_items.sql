SELECT i.ar_id, i.currency, CAST(rem AS DOUBLE) AS remaining,
  CAST((2 * CAST(rem * 100 AS HUGEINT) * CAST(amount_vnd * 100 AS HUGEINT) + 100 * CAST(amount * 100 AS HUGEINT)) // (200 * CAST(amount * 100 AS HUGEINT)) AS DOUBLE) AS booked_vnd,
  CAST(round(CAST(rem AS DECIMAL(28,4)) * CAST(r.rate_vnd AS DECIMAL(28,10)), 0) AS DOUBLE) AS revalued_vnd,
  CAST(round(CAST(rem AS DECIMAL(28,4)) * CAST(r.rate_vnd AS DECIMAL(28,10)), 0) AS DOUBLE) - CAST((2 * CAST(rem * 100 AS HUGEINT) * CAST(amount_vnd * 100 AS HUGEINT) + 100 * CAST(amount * 100 AS HUGEINT)) // (200 * CAST(amount * 100 AS HUGEINT)) AS DOUBLE) AS unrealised_gain
FROM (SELECT *, CAST(amount - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS rem FROM $remaining_ar_dec
      WHERE currency IN ('USD', 'EUR', 'JPY', 'SGD') AND status <> 'PAID' AND amount > 0
        AND amount_vnd IS NOT NULL AND amount - coalesce(paid_amount, 0) > 0) i
JOIN $fx_current r ON i.currency = r.currency
