-- SKU master after merging every landed product file: newest landing wins.
WITH updates AS (
    SELECT product_id AS sku_id, lower(trim(product_category_name, ' ')) AS category, landed_at AS updated_at
    FROM product_feed
    WHERE product_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id
                                 ORDER BY updated_at DESC NULLS LAST, category ASC NULLS LAST) AS pick
    FROM updates
)
SELECT sku_id, category, updated_at FROM ranked WHERE pick = 1
