-- customers_quarantine: every customers feed row meeting the reject rule, copies kept.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       'customer_id_null' AS failure_reason,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM customer_feed
WHERE customer_id IS NULL
