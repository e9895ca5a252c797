-- sellers_raw: accepted sellers rows, one per distinct source-column tuple,
-- keeping the lineage of the earliest-landed copy (ties: smallest file name).
WITH accepted AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY seller_id, seller_zip_code_prefix, seller_city, seller_state
               ORDER BY landed_at, source_file) AS copy_rank
    FROM seller_feed
    WHERE seller_id IS NOT NULL
)
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM accepted
WHERE copy_rank = 1
