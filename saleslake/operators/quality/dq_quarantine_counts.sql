-- Quarantined rows by source and failure reason, sales quarantine included.
WITH bronze_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
bronze_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM order_item_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0
),
order_lines AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           o.order_approved_at, o.order_delivered_carrier_date,
           o.order_delivered_customer_date, o.order_estimated_delivery_date,
           i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
           i.price, i.freight_value
    FROM bronze_orders o
    JOIN bronze_items i ON o.order_id = i.order_id
),
quarantined AS (
    SELECT 'customers' AS source, 'customer_id_null' AS failure_reason FROM customer_feed WHERE customer_id IS NULL
    UNION ALL
    SELECT 'orders' AS source, 'invalid_order_record' AS failure_reason FROM order_feed WHERE order_id IS NULL OR customer_id IS NULL
    UNION ALL
    SELECT 'order_items' AS source, 'invalid_order_item' AS failure_reason FROM order_item_feed WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0
    UNION ALL
    SELECT 'payments' AS source, 'invalid_payment' AS failure_reason FROM payment_feed WHERE order_id IS NULL OR payment_value <= 0
    UNION ALL
    SELECT 'products' AS source, 'product_id_null' AS failure_reason FROM product_feed WHERE product_id IS NULL
    UNION ALL
    SELECT 'sellers' AS source, 'seller_id_null' AS failure_reason FROM seller_feed WHERE seller_id IS NULL
    UNION ALL
    SELECT 'sales', 'invalid_sales_record' FROM order_lines
    WHERE price <= 0 OR order_id IS NULL OR product_id IS NULL OR seller_id IS NULL
)
SELECT source, failure_reason, count(*) AS rows
FROM quarantined
GROUP BY source, failure_reason
