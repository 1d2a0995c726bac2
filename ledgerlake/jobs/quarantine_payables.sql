SELECT ap_id, kafka_partition, kafka_offset, _error_type, _error_column,
  'accounts_payable' AS _source_table, $now AS _quarantined_at
FROM $quarantined_ap
