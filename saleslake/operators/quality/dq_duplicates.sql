-- Copies removed at bronze and business-key repeats remaining, per source.
SELECT 'customers' AS source,
       (SELECT count(*) FROM customer_feed WHERE customer_id IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customer_feed WHERE customer_id IS NOT NULL)) AS copies_removed,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customer_feed WHERE customer_id IS NOT NULL))
         - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customer_feed WHERE customer_id IS NOT NULL))) AS key_repeats
UNION ALL
SELECT 'orders' AS source,
       (SELECT count(*) FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)) AS copies_removed,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL))
         - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL))) AS key_repeats
UNION ALL
SELECT 'order_items' AS source,
       (SELECT count(*) FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0)
         - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0)) AS copies_removed,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0))
         - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0))) AS key_repeats
UNION ALL
SELECT 'payments' AS source,
       (SELECT count(*) FROM payment_feed WHERE order_id IS NOT NULL AND payment_value > 0)
         - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payment_feed WHERE order_id IS NOT NULL AND payment_value > 0)) AS copies_removed,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payment_feed WHERE order_id IS NOT NULL AND payment_value > 0))
         - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payment_feed WHERE order_id IS NOT NULL AND payment_value > 0))) AS key_repeats
UNION ALL
SELECT 'products' AS source,
       (SELECT count(*) FROM product_feed WHERE product_id IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT product_id, product_category_name FROM product_feed WHERE product_id IS NOT NULL)) AS copies_removed,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, product_category_name FROM product_feed WHERE product_id IS NOT NULL))
         - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM (SELECT DISTINCT product_id, product_category_name FROM product_feed WHERE product_id IS NOT NULL))) AS key_repeats
UNION ALL
SELECT 'sellers' AS source,
       (SELECT count(*) FROM seller_feed WHERE seller_id IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM seller_feed WHERE seller_id IS NOT NULL)) AS copies_removed,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM seller_feed WHERE seller_id IS NOT NULL))
         - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM seller_feed WHERE seller_id IS NOT NULL))) AS key_repeats
