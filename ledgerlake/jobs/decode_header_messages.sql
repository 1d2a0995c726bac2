WITH m AS (
  SELECT kafka_partition, kafka_offset, raw_payload, coalesce(CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END, false) AS ok
  FROM bronze_messages WHERE topic = 'erp.transactions'),
o AS (
  SELECT *, CASE WHEN ok AND json_type(raw_payload, '$$.payload') = 'OBJECT' THEN json_extract(raw_payload, '$$.payload')
                 WHEN ok THEN CAST(raw_payload AS JSON) END AS obj
  FROM m)
SELECT kafka_partition, kafka_offset, obj->>'txn_id' AS txn_id, obj->>'doc_type' AS doc_type,
  obj->>'company_code' AS company_code,
  DATE '1970-01-01' + TRY_CAST(obj->>'posting_date' AS INTEGER) AS posting_date,
  DATE '1970-01-01' + TRY_CAST(obj->>'document_date' AS INTEGER) AS document_date,
  make_timestamp(TRY_CAST(obj->>'entry_date' AS BIGINT)) AS entry_date, obj->>'currency' AS currency,
  TRY_CAST(obj->>'total_debit' AS DECIMAL(18,2)) AS total_debit,
  TRY_CAST(obj->>'total_credit' AS DECIMAL(18,2)) AS total_credit, obj->>'status' AS status,
  make_timestamp(TRY_CAST(obj->>'_updated_at' AS BIGINT)) AS _updated_at,
  CASE WHEN ok THEN coalesce(obj->>'__op', 'c') END AS _cdc_op,
  TRY_CAST(obj->>'__ts_ms' AS BIGINT) AS _cdc_ts_ms,
  CASE WHEN ok THEN coalesce(obj->>'__op' = 'd' OR obj->>'__deleted' = 'true', false) ELSE false END AS _is_deleted,
  NOT ok AS _malformed
FROM o
