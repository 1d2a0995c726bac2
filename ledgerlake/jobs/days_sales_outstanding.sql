SELECT sales_channel, outstanding, sales_90d,
  CAST(round(outstanding * 90 / nullif(sales_90d, 0), 1) AS DECIMAL(38,1)) AS dso_days
FROM (SELECT sales_channel,
    CAST(coalesce(sum(amount - coalesce(paid_amount, 0)) FILTER (WHERE status <> 'PAID'), 0) AS DECIMAL(38,2)) AS outstanding,
    CAST(coalesce(sum(amount) FILTER (WHERE invoice_date > $as_of - 90 AND invoice_date <= $as_of), 0) AS DECIMAL(38,2)) AS sales_90d
  FROM $remaining_ar_dec GROUP BY sales_channel)
