SELECT topic, kafka_partition, kafka_offset, any_value(raw_payload) AS raw_payload,
  'MALFORMED_PAYLOAD' AS _error_type, substr(topic, 5) AS _source_table
FROM bronze_messages
WHERE topic IN ('erp.transactions', 'erp.general_ledger', 'erp.accounts_receivable', 'erp.accounts_payable',
                'erp.customers', 'erp.vendors', 'erp.fx_rates', 'erp.budget_plan')
  AND NOT coalesce(CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END, false)
GROUP BY topic, kafka_partition, kafka_offset
