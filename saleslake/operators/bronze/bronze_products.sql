-- products_raw: accepted products rows, one per distinct source-column tuple,
-- keeping the lineage of the earliest-landed copy (ties: smallest file name).
WITH accepted AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY product_id, product_category_name
               ORDER BY landed_at, source_file) AS copy_rank
    FROM product_feed
    WHERE product_id IS NOT NULL
)
SELECT product_id, product_category_name,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM accepted
WHERE copy_rank = 1
