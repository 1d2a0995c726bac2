WITH m AS (SELECT * FROM $all_quarantine)
SELECT error_type, count(*) AS error_count, list_sort(list_distinct(list(source_table))) AS tables,
  (SELECT count(*) FROM m) AS total_errors, (SELECT count(DISTINCT error_type) FROM m) AS n_rules,
  (SELECT count(DISTINCT source_table) FROM m) AS n_tables
FROM m GROUP BY error_type
