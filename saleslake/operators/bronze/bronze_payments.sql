-- payments_raw: accepted payments rows, one per distinct source-column tuple,
-- keeping the lineage of the earliest-landed copy (ties: smallest file name).
WITH accepted AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id, payment_sequential, payment_type, payment_installments, payment_value
               ORDER BY landed_at, source_file) AS copy_rank
    FROM payment_feed
    WHERE order_id IS NOT NULL AND payment_value > 0
)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM accepted
WHERE copy_rank = 1
