-- Every landed order item row and whether it was sold, or where it was dropped.
WITH judged AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, source_file, landed_at,
           coalesce(order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0, false) AS accepted,
           coalesce(order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0, false) AS rejected
    FROM order_item_feed
), known AS (
    SELECT DISTINCT order_id FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY accepted, order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
        ORDER BY landed_at, source_file) AS copy_no
    FROM judged
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY accepted AND copy_no = 1, order_id, product_id
        ORDER BY order_item_id NULLS LAST, seller_id NULLS LAST, price NULLS LAST, freight_value NULLS LAST,
                 shipping_limit_date NULLS LAST) AS line_no
    FROM numbered
)
SELECT r.order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, source_file,
       CASE WHEN rejected THEN 'quarantined' WHEN NOT accepted THEN 'lost' WHEN copy_no > 1 THEN 'copy'
            WHEN k.order_id IS NULL THEN 'no_order' WHEN line_no = 1 THEN 'sold' ELSE 'collapsed' END AS outcome
FROM ranked r LEFT JOIN known k ON k.order_id = r.order_id
