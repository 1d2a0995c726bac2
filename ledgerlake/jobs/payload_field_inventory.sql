WITH m AS (
  SELECT topic, kafka_timestamp, CASE WHEN json_valid(raw_payload) THEN CAST(raw_payload AS JSON) END AS j FROM bronze_messages
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset) = 1),
o AS (
  SELECT topic, kafka_timestamp, CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN j->'$.payload' ELSE j END AS j
  FROM m WHERE json_type(j) = 'OBJECT'),
f AS (SELECT topic, kafka_timestamp, e.key AS field_name, e.type AS t FROM o, json_each(o.j) e)
SELECT topic, field_name, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(*) AS num_messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM f GROUP BY ALL
