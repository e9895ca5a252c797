WITH landed AS (
    SELECT 'orders' AS source, order_id, CAST(NULL AS INTEGER) AS line_no, landed_at,
           order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AS valid,
           order_id IS NOT NULL AS known
    FROM order_feed
    UNION ALL
    SELECT 'order_items', order_id, order_item_id, landed_at,
           order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND coalesce(price > 0, false),
           order_id IS NOT NULL AND order_item_id IS NOT NULL
    FROM order_item_feed
    UNION ALL
    SELECT 'payments', order_id, payment_sequential, landed_at,
           order_id IS NOT NULL AND coalesce(payment_value > 0, false),
           order_id IS NOT NULL AND payment_sequential IS NOT NULL
    FROM payment_feed
)
SELECT source, order_id, line_no,
       count(*) FILTER (WHERE NOT valid) AS rejected_rows,
       max(landed_at) FILTER (WHERE NOT valid) AS last_rejected_at,
       min(landed_at) FILTER (WHERE valid AND known) AS accepted_at
FROM landed
GROUP BY source, order_id, line_no
HAVING count(*) FILTER (WHERE NOT valid) > 0
