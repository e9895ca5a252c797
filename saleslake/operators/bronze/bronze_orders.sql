-- orders_raw: accepted orders rows, one per distinct source-column tuple,
-- keeping the lineage of the earliest-landed copy (ties: smallest file name).
WITH accepted AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
               ORDER BY landed_at, source_file) AS copy_rank
    FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM accepted
WHERE copy_rank = 1
