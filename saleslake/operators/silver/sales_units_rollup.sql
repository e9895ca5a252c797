-- True units and amounts per (invoice, SKU, distributor).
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
first_purchase AS (
    SELECT order_id, min(order_purchase_timestamp) AS first_purchase
    FROM bronze_orders
    GROUP BY order_id
)
SELECT i.order_id AS invoice_id, i.product_id AS sku_id, i.seller_id AS distributor_id,
       CAST(timezone('UTC', p.first_purchase) AS DATE) AS invoice_date,
       count(*) AS units,
       sum(CAST(nullif(CAST(i.price AS VARCHAR), 'nan') AS DECIMAL(18,2))) AS sales_value
FROM bronze_items i
JOIN first_purchase p ON i.order_id = p.order_id
GROUP BY i.order_id, i.product_id, i.seller_id, p.first_purchase
