-- Per invoice: accepted payments against the value of all its accepted unit lines.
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
bronze_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM payment_feed
    WHERE order_id IS NOT NULL AND payment_value > 0
),
first_purchase AS (
    SELECT order_id, min(order_purchase_timestamp) AS p FROM bronze_orders GROUP BY order_id
),
item_value AS (
    SELECT i.order_id, sum(CAST(nullif(CAST(i.price AS VARCHAR), 'nan') AS DECIMAL(18,2)) + coalesce(CAST(nullif(CAST(i.freight_value AS VARCHAR), 'nan') AS DECIMAL(18,2)), 0)) AS items_value,
           count(*) AS lines, min(f.p) AS p
    FROM bronze_items i
    JOIN first_purchase f ON f.order_id = i.order_id
    GROUP BY i.order_id
),
paid AS (
    SELECT order_id, sum(CAST(nullif(CAST(payment_value AS VARCHAR), 'nan') AS DECIMAL(18,2))) AS paid_value, count(*) AS payments
    FROM bronze_payments
    GROUP BY order_id
),
joined AS (
    SELECT coalesce(v.order_id, p.order_id) AS invoice_id, v.p, v.lines, v.items_value, p.payments, p.paid_value
    FROM item_value v
    FULL OUTER JOIN paid p ON v.order_id = p.order_id
)
SELECT invoice_id,
       CAST(timezone('UTC', p) AS DATE) AS invoice_date,
       coalesce(lines, 0) AS lines,
       CAST(items_value AS DECIMAL(38,2)) AS items_value,
       coalesce(payments, 0) AS payments,
       CAST(paid_value AS DECIMAL(38,2)) AS paid_value,
       CAST(paid_value - items_value AS DECIMAL(38,2)) AS difference,
       CASE WHEN lines IS NULL THEN 'payment_without_sale'
            WHEN paid_value IS NULL THEN 'unpaid'
            WHEN abs(paid_value - items_value) <= abs(items_value) * 0.02 THEN 'matched'
            WHEN paid_value - items_value < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM joined
