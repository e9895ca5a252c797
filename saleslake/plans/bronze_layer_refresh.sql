-- Tables written by the bronze job with their row counts.
SELECT 'customers_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customer_feed WHERE customer_id IS NOT NULL)) AS row_count
UNION ALL
SELECT 'customers_quarantine', 'bronze_quarantine', (SELECT count(*) FROM customer_feed WHERE customer_id IS NULL)
UNION ALL
SELECT 'orders_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)) AS row_count
UNION ALL
SELECT 'orders_quarantine', 'bronze_quarantine', (SELECT count(*) FROM order_feed WHERE order_id IS NULL OR customer_id IS NULL)
UNION ALL
SELECT 'order_items_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0)) AS row_count
UNION ALL
SELECT 'order_items_quarantine', 'bronze_quarantine', (SELECT count(*) FROM order_item_feed WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0)
UNION ALL
SELECT 'payments_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payment_feed WHERE order_id IS NOT NULL AND payment_value > 0)) AS row_count
UNION ALL
SELECT 'payments_quarantine', 'bronze_quarantine', (SELECT count(*) FROM payment_feed WHERE order_id IS NULL OR payment_value <= 0)
UNION ALL
SELECT 'products_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT product_id, product_category_name FROM product_feed WHERE product_id IS NOT NULL)) AS row_count
UNION ALL
SELECT 'products_quarantine', 'bronze_quarantine', (SELECT count(*) FROM product_feed WHERE product_id IS NULL)
UNION ALL
SELECT 'sellers_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM seller_feed WHERE seller_id IS NOT NULL)) AS row_count
UNION ALL
SELECT 'sellers_quarantine', 'bronze_quarantine', (SELECT count(*) FROM seller_feed WHERE seller_id IS NULL)
