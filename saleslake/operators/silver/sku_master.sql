-- silver_sku_master: one standardised category per sku_id.
WITH skus AS (
    SELECT sku_id, category
    FROM (
        SELECT sku_id, category,
               row_number() OVER (PARTITION BY sku_id ORDER BY category ASC NULLS LAST) AS pick
        FROM (
            SELECT product_id AS sku_id, lower(trim(product_category_name, ' ')) AS category
            FROM product_feed
            WHERE product_id IS NOT NULL
        ) std
    ) ranked
    WHERE pick = 1
)
SELECT sku_id, category FROM skus
