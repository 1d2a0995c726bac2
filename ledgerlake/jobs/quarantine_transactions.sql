SELECT kafka_partition, kafka_offset, txn_id, _error_type, _error_column,
  'transactions' AS _source_table, $now AS _quarantined_at
FROM $quarantined_headers
