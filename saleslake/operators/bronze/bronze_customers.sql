-- customers_raw: accepted customers rows, one per distinct source-column tuple,
-- keeping the lineage of the earliest-landed copy (ties: smallest file name).
WITH accepted AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
               ORDER BY landed_at, source_file) AS copy_rank
    FROM customer_feed
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM accepted
WHERE copy_rank = 1
