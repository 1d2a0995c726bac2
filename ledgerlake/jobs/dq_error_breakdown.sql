SELECT source_table, error_type, error_count,
  CAST(row_number() OVER (PARTITION BY source_table ORDER BY error_count DESC, error_type) AS INTEGER) AS rank_in_table
FROM (SELECT source_table, coalesce(error_type, 'UNKNOWN') AS error_type, count(*) AS error_count
      FROM $all_quarantine GROUP BY ALL)
