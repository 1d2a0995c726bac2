WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE txn_id IS NULL) AS u0,
    count(*) FILTER (WHERE company_code IS NULL) AS u1,
    count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('POSTED', 'DRAFT', 'VOID')) AS u2,
    count(*) FILTER (WHERE total_debit < 0) AS u3,
    count(*) FILTER (WHERE total_credit < 0) AS u4
  FROM $silver_headers),
e AS (
  SELECT 'txn_id_not_null' AS expectation, n AS element_count, u0 AS unexpected_count FROM c
  UNION ALL SELECT 'company_code_not_null', n, u1 FROM c
  UNION ALL SELECT 'status_in_set', n, u2 FROM c
  UNION ALL SELECT 'total_debit_non_negative', n, u3 FROM c
  UNION ALL SELECT 'total_credit_non_negative', n, u4 FROM c)
SELECT expectation, element_count, unexpected_count, unexpected_count = 0 AS success FROM e
UNION ALL
SELECT 'overall', max(element_count), CAST(sum(unexpected_count) AS BIGINT), bool_and(unexpected_count = 0) FROM e
