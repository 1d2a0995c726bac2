SELECT CAST(CASE WHEN due_date < $as_of THEN NULL ELSE date_trunc('week', due_date) END AS DATE) AS due_week,
  due_date < $as_of AS overdue, count(*) AS num_items, CAST(sum(rem) AS DECIMAL(38,2)) AS amount_due
FROM (SELECT *, amount - coalesce(paid_amount, 0) AS rem FROM $remaining_ap_dec WHERE status <> 'PAID')
WHERE rem > 0 AND (due_date < $as_of OR due_date <= $as_of + 89)
GROUP BY ALL
