SELECT ar_id, kafka_partition, kafka_offset, _error_type, _error_column,
  'accounts_receivable' AS _source_table, $now AS _quarantined_at
FROM $quarantined_ar
