-- products_quarantine: every products feed row meeting the reject rule, copies kept.
SELECT product_id, product_category_name,
       'product_id_null' AS failure_reason,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM product_feed
WHERE product_id IS NULL
