-- Nulls in each required id column on the unfiltered feeds.
SELECT 'customers' AS source, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing, count(*) AS rows FROM customer_feed
UNION ALL
SELECT 'orders' AS source, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS missing, count(*) AS rows FROM order_feed
UNION ALL
SELECT 'orders' AS source, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing, count(*) AS rows FROM order_feed
UNION ALL
SELECT 'order_items' AS source, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS missing, count(*) AS rows FROM order_item_feed
UNION ALL
SELECT 'order_items' AS source, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS missing, count(*) AS rows FROM order_item_feed
UNION ALL
SELECT 'order_items' AS source, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS missing, count(*) AS rows FROM order_item_feed
UNION ALL
SELECT 'payments' AS source, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS missing, count(*) AS rows FROM payment_feed
UNION ALL
SELECT 'products' AS source, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS missing, count(*) AS rows FROM product_feed
UNION ALL
SELECT 'sellers' AS source, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS missing, count(*) AS rows FROM seller_feed
