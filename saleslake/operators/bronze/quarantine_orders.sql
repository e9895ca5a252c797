-- orders_quarantine: every orders feed row meeting the reject rule, copies kept.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       'invalid_order_record' AS failure_reason,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM order_feed
WHERE order_id IS NULL OR customer_id IS NULL
