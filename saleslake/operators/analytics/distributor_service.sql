-- Monthly service level per distributor, by the current state of each order.
WITH ranked AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, landed_at AS last_landed_at,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY landed_at DESC NULLS LAST,
                        order_delivered_customer_date DESC NULLS LAST,
                        order_delivered_carrier_date DESC NULLS LAST,
                        order_approved_at DESC NULLS LAST,
                        order_status ASC NULLS LAST, customer_id ASC NULLS LAST,
                        order_purchase_timestamp ASC NULLS LAST,
                        order_estimated_delivery_date ASC NULLS LAST) AS pick
    FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
shares AS (
    SELECT order_id, seller_id, min(shipping_limit_date) AS shipping_limit
    FROM order_item_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0
    GROUP BY ALL
),
counted AS (
    SELECT CAST(date_trunc('month', timezone('UTC', order_purchase_timestamp)) AS DATE) AS period_start,
           seller_id AS distributor_id, count(*) AS orders,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit) AS late_handovers,
           count(order_delivered_customer_date) AS deliveries,
           count(*) FILTER (CAST(timezone('UTC', order_delivered_customer_date) AS DATE)
                            > CAST(timezone('UTC', order_estimated_delivery_date) AS DATE)) AS late_deliveries,
           sum(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS lead
    FROM ranked JOIN shares USING (order_id)
    WHERE pick = 1
    GROUP BY ALL
)
SELECT period_start, distributor_id, orders, late_handovers, deliveries, late_deliveries,
       CASE WHEN deliveries > 0 THEN 1 - late_deliveries / deliveries END AS on_time_rate,
       CASE WHEN deliveries > 0 THEN CAST(lead AS DOUBLE) / (deliveries * 86400000000.0::DOUBLE) END AS avg_lead_days
FROM counted
