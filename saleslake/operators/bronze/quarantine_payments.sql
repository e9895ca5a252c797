-- payments_quarantine: every payments feed row meeting the reject rule, copies kept.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       'invalid_payment' AS failure_reason,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM payment_feed
WHERE order_id IS NULL OR payment_value <= 0
