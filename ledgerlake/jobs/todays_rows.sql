SELECT * FROM bronze_messages WHERE CAST(ingested_at AS DATE) = $as_of
