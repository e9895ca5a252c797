-- Orders in each status after each landed batch, and how many entered and left it.
WITH accepted AS (
    SELECT *, lower(trim(order_status, ' ')) AS status FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), batches AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS n FROM (SELECT DISTINCT batch_id FROM order_feed)
), states AS (
    SELECT b.n, b.batch_id, a.order_id, a.status
    FROM batches b JOIN accepted a ON a.batch_id <= b.batch_id
    QUALIFY row_number() OVER (PARTITION BY b.n, a.order_id
        ORDER BY a.landed_at DESC, order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
                 order_approved_at DESC NULLS LAST, order_status NULLS LAST, customer_id, order_purchase_timestamp,
                 order_estimated_delivery_date NULLS LAST) = 1
), moves AS (
    SELECT s.batch_id, s.status, 1 AS orders, CAST(p.order_id IS NULL OR p.status IS DISTINCT FROM s.status AS INT) AS entered, 0 AS departed
    FROM states s LEFT JOIN states p ON p.order_id = s.order_id AND p.n = s.n - 1
    UNION ALL
    SELECT s.batch_id, p.status, 0, 0, 1
    FROM states s JOIN states p ON p.order_id = s.order_id AND p.n = s.n - 1 AND p.status IS DISTINCT FROM s.status
)
SELECT batch_id, status, sum(orders) AS orders, sum(entered) AS entered, sum(departed) AS departed
FROM moves GROUP BY batch_id, status
