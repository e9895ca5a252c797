-- Each landed file's declared row count against the rows that arrived.
WITH counted AS (
    SELECT source_file, count(*) AS counted_rows FROM (
        SELECT source_file FROM customer_feed
        UNION ALL
        SELECT source_file FROM order_feed
        UNION ALL
        SELECT source_file FROM order_item_feed
        UNION ALL
        SELECT source_file FROM payment_feed
        UNION ALL
        SELECT source_file FROM product_feed
        UNION ALL
        SELECT source_file FROM seller_feed
    ) rows_by_file
    GROUP BY source_file
)
SELECT f.file_name, f.source, f.batch_id, f.declared_rows,
       coalesce(c.counted_rows, 0) AS counted_rows,
       coalesce(c.counted_rows, 0) - f.declared_rows AS difference,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN f.declared_rows = coalesce(c.counted_rows, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM landed_files f
LEFT JOIN counted c ON c.source_file = f.file_name
