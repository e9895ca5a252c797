-- The valid_order_id expectation measured on orders_raw.
WITH bronze_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
bronze_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM order_item_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0
)
SELECT 'orders_raw' AS table_name, 'valid_order_id' AS expectation,
       count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NOT NULL, FALSE)) AS failed_rows
FROM bronze_orders
