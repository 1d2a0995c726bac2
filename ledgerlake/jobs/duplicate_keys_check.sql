WITH h AS (
  SELECT doc_number FROM $remaining_headers
  UNION ALL SELECT doc_number FROM $distinct_null_key_headers WHERE NOT $is_del)
SELECT 'doc_number' AS "check", doc_number AS key_value, count(*) AS occurrences
FROM h WHERE doc_number IS NOT NULL GROUP BY doc_number HAVING count(*) > 1
UNION ALL
SELECT 'txn_line', txn_id || '#' || CAST(line_item AS VARCHAR), count(*)
FROM $remaining_lines WHERE txn_id IS NOT NULL AND line_item IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'invoice_no', invoice_no, count(*)
FROM $remaining_receivables WHERE invoice_no IS NOT NULL GROUP BY 2 HAVING count(*) > 1
