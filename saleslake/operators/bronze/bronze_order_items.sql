-- order_items_raw: accepted order_items rows, one per distinct source-column tuple,
-- keeping the lineage of the earliest-landed copy (ties: smallest file name).
WITH accepted AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
               ORDER BY landed_at, source_file) AS copy_rank
    FROM order_item_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0
)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM accepted
WHERE copy_rank = 1
