-- Current state of every order after merging every landed order file: newest landing wins.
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
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, last_landed_at FROM ranked WHERE pick = 1
