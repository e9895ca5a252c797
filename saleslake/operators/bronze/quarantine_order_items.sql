-- order_items_quarantine: every order_items feed row meeting the reject rule, copies kept.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       'invalid_order_item' AS failure_reason,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM order_item_feed
WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0
