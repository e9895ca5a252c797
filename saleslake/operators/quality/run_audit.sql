-- Run log rows per source and landed batch.
SELECT 'customers' AS source, batch_id,
       count(*) AS rows_read,
       count(*) FILTER (WHERE customer_id IS NOT NULL) AS rows_accepted,
       count(*) FILTER (WHERE customer_id IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, FALSE) AND NOT coalesce(customer_id IS NULL, FALSE)) AS rows_lost,
       current_timestamp AS run_ts
FROM customer_feed
GROUP BY batch_id
UNION ALL
SELECT 'orders' AS source, batch_id,
       count(*) AS rows_read,
       count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL) AS rows_accepted,
       count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL, FALSE) AND NOT coalesce(order_id IS NULL OR customer_id IS NULL, FALSE)) AS rows_lost,
       current_timestamp AS run_ts
FROM order_feed
GROUP BY batch_id
UNION ALL
SELECT 'order_items' AS source, batch_id,
       count(*) AS rows_read,
       count(*) FILTER (WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0) AS rows_accepted,
       count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0) AS rows_quarantined,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0, FALSE) AND NOT coalesce(order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0, FALSE)) AS rows_lost,
       current_timestamp AS run_ts
FROM order_item_feed
GROUP BY batch_id
UNION ALL
SELECT 'payments' AS source, batch_id,
       count(*) AS rows_read,
       count(*) FILTER (WHERE order_id IS NOT NULL AND payment_value > 0) AS rows_accepted,
       count(*) FILTER (WHERE order_id IS NULL OR payment_value <= 0) AS rows_quarantined,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL AND payment_value > 0, FALSE) AND NOT coalesce(order_id IS NULL OR payment_value <= 0, FALSE)) AS rows_lost,
       current_timestamp AS run_ts
FROM payment_feed
GROUP BY batch_id
UNION ALL
SELECT 'products' AS source, batch_id,
       count(*) AS rows_read,
       count(*) FILTER (WHERE product_id IS NOT NULL) AS rows_accepted,
       count(*) FILTER (WHERE product_id IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL, FALSE) AND NOT coalesce(product_id IS NULL, FALSE)) AS rows_lost,
       current_timestamp AS run_ts
FROM product_feed
GROUP BY batch_id
UNION ALL
SELECT 'sellers' AS source, batch_id,
       count(*) AS rows_read,
       count(*) FILTER (WHERE seller_id IS NOT NULL) AS rows_accepted,
       count(*) FILTER (WHERE seller_id IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT coalesce(seller_id IS NOT NULL, FALSE) AND NOT coalesce(seller_id IS NULL, FALSE)) AS rows_lost,
       current_timestamp AS run_ts
FROM seller_feed
GROUP BY batch_id
