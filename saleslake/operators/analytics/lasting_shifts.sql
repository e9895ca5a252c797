-- Cumulative drift of each source's quarantine rate and each distributor's share of weekly sales.
WITH RECURSIVE bronze_orders AS (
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
ranked_lines AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id, product_id
               ORDER BY order_item_id ASC NULLS LAST, seller_id ASC NULLS LAST,
                        price ASC NULLS LAST, freight_value ASC NULLS LAST,
                        order_purchase_timestamp ASC NULLS LAST, customer_id ASC NULLS LAST,
                        order_status ASC NULLS LAST) AS survivor_rank
    FROM order_lines
    WHERE price > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL
      AND seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
fact AS (
    SELECT order_id AS invoice_id,
           seller_id AS distributor_id,
           customer_id AS retailer_id,
           product_id AS sku_id,
           CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS invoice_date,
           CAST(1 AS INTEGER) AS quantity,
           CAST(nullif(CAST(price + freight_value AS VARCHAR), 'nan') AS DECIMAL(18,2)) AS gross_amount,
           CAST(nullif(CAST(price AS VARCHAR), 'nan') AS DECIMAL(18,2)) AS net_amount,
           CAST(nullif(CAST(price AS VARCHAR), 'nan') AS DECIMAL(18,2)) AS sales_value,
           order_status AS channel,
           current_timestamp AS processing_ts
    FROM ranked_lines
    WHERE survivor_rank = 1
), weekly AS (
    SELECT distributor_id, strftime(date_trunc('week', invoice_date), '%Y-%m-%d') AS period, count(*) AS part FROM fact GROUP BY ALL
), weeks AS (
    SELECT period, sum(part) AS whole FROM weekly GROUP BY period
), periods AS (
    SELECT 'source' AS kind, 'customers' AS series, batch_id AS period, count(*) FILTER (WHERE customer_id IS NULL) AS part, count(*) AS whole, 26 AS base, 0.2 AS t FROM customer_feed GROUP BY batch_id
    UNION ALL
    SELECT 'source' AS kind, 'orders' AS series, batch_id AS period, count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS part, count(*) AS whole, 26 AS base, 0.2 AS t FROM order_feed GROUP BY batch_id
    UNION ALL
    SELECT 'source' AS kind, 'order_items' AS series, batch_id AS period, count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0) AS part, count(*) AS whole, 26 AS base, 0.2 AS t FROM order_item_feed GROUP BY batch_id
    UNION ALL
    SELECT 'source' AS kind, 'payments' AS series, batch_id AS period, count(*) FILTER (WHERE order_id IS NULL OR payment_value <= 0) AS part, count(*) AS whole, 26 AS base, 0.2 AS t FROM payment_feed GROUP BY batch_id
    UNION ALL
    SELECT 'source' AS kind, 'products' AS series, batch_id AS period, count(*) FILTER (WHERE product_id IS NULL) AS part, count(*) AS whole, 26 AS base, 0.2 AS t FROM product_feed GROUP BY batch_id
    UNION ALL
    SELECT 'source' AS kind, 'sellers' AS series, batch_id AS period, count(*) FILTER (WHERE seller_id IS NULL) AS part, count(*) AS whole, 26 AS base, 0.2 AS t FROM seller_feed GROUP BY batch_id
    UNION ALL
    SELECT 'distributor', d.distributor_id, w.period, coalesce(x.part, 0), w.whole, 52, 0.5
    FROM (SELECT DISTINCT distributor_id FROM weekly) d CROSS JOIN weeks w
    LEFT JOIN weekly x ON x.distributor_id = d.distributor_id AND x.period = w.period
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY kind, series ORDER BY period) AS n FROM periods
), shares AS (
    SELECT *, sum(part) FILTER (WHERE n <= base) OVER s / nullif(sum(whole) FILTER (WHERE n <= base) OVER s, 0)::DOUBLE AS p
    FROM numbered WINDOW s AS (PARTITION BY kind, series)
), sums AS (
    SELECT kind, series, n, period, 0.0::DOUBLE AS above, 0.0::DOUBLE AS below FROM shares WHERE n = base
    UNION ALL
    SELECT s.kind, s.series, s.n, s.period, greatest(0, above + part - (1 + t) * p * whole), greatest(0, below + (1 - t) * p * whole - part)
    FROM sums JOIN shares s ON s.kind = sums.kind AND s.series = sums.series AND s.n = sums.n + 1
)
SELECT kind, series, s.period, above, below, above > 25 OR below > 25 AS flagged
FROM sums s JOIN shares USING (kind, series, n) WHERE n > base
