-- Flag a source whose batch quarantine rate rose over 20% on its previous batch.
WITH per_batch AS (
    SELECT 'customers' AS source, batch_id, count(*) AS read, count(*) FILTER (WHERE customer_id IS NULL) AS quarantined
    FROM customer_feed GROUP BY batch_id
    UNION ALL
    SELECT 'orders' AS source, batch_id, count(*) AS read, count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS quarantined
    FROM order_feed GROUP BY batch_id
    UNION ALL
    SELECT 'order_items' AS source, batch_id, count(*) AS read, count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0) AS quarantined
    FROM order_item_feed GROUP BY batch_id
    UNION ALL
    SELECT 'payments' AS source, batch_id, count(*) AS read, count(*) FILTER (WHERE order_id IS NULL OR payment_value <= 0) AS quarantined
    FROM payment_feed GROUP BY batch_id
    UNION ALL
    SELECT 'products' AS source, batch_id, count(*) AS read, count(*) FILTER (WHERE product_id IS NULL) AS quarantined
    FROM product_feed GROUP BY batch_id
    UNION ALL
    SELECT 'sellers' AS source, batch_id, count(*) AS read, count(*) FILTER (WHERE seller_id IS NULL) AS quarantined
    FROM seller_feed GROUP BY batch_id
),
rated AS (
    SELECT *, CAST(quarantined AS DOUBLE) / read AS rate FROM per_batch
),
with_prior AS (
    SELECT *, lag(rate) OVER (PARTITION BY source ORDER BY batch_id) AS prior_rate FROM rated
)
SELECT source, batch_id, read, quarantined, rate, prior_rate,
       coalesce(CASE WHEN prior_rate > 0 THEN (rate - prior_rate) / prior_rate > 0.2
                     WHEN prior_rate = 0 THEN rate > 0
                     ELSE FALSE END, FALSE) AS flagged
FROM with_prior
