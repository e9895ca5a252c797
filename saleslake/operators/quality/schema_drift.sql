-- Columns missing, extra or moved in each landed header against the fixed column list.
WITH expected_columns(source, column_name, expected_position) AS (
    VALUES
        ('customers', 'customer_id', 1),
        ('customers', 'customer_unique_id', 2),
        ('customers', 'customer_zip_code_prefix', 3),
        ('customers', 'customer_city', 4),
        ('customers', 'customer_state', 5),
        ('orders', 'order_id', 1),
        ('orders', 'customer_id', 2),
        ('orders', 'order_status', 3),
        ('orders', 'order_purchase_timestamp', 4),
        ('orders', 'order_approved_at', 5),
        ('orders', 'order_delivered_carrier_date', 6),
        ('orders', 'order_delivered_customer_date', 7),
        ('orders', 'order_estimated_delivery_date', 8),
        ('order_items', 'order_id', 1),
        ('order_items', 'order_item_id', 2),
        ('order_items', 'product_id', 3),
        ('order_items', 'seller_id', 4),
        ('order_items', 'shipping_limit_date', 5),
        ('order_items', 'price', 6),
        ('order_items', 'freight_value', 7),
        ('payments', 'order_id', 1),
        ('payments', 'payment_sequential', 2),
        ('payments', 'payment_type', 3),
        ('payments', 'payment_installments', 4),
        ('payments', 'payment_value', 5),
        ('products', 'product_id', 1),
        ('products', 'product_category_name', 2),
        ('sellers', 'seller_id', 1),
        ('sellers', 'seller_zip_code_prefix', 2),
        ('sellers', 'seller_city', 3),
        ('sellers', 'seller_state', 4)
),
parts AS (
    SELECT file_name, source,
           string_split(regexp_replace(regexp_replace(header_line, '^\x{FEFF}', ''), '\r$', ''), ',') AS names
    FROM landed_files
),
fields AS (
    SELECT file_name, source, unnest(range(1, len(names) + 1)) AS position, unnest(names) AS raw_name
    FROM parts
),
found AS (
    SELECT file_name, source,
           lower(replace(replace(regexp_replace(raw_name, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', '_'), ' ', '_')) AS column_name,
           CAST(min(position) AS INTEGER) AS found_position
    FROM fields
    GROUP BY 1, 2, 3
),
expected AS (
    SELECT f.file_name, f.source, e.column_name, e.expected_position
    FROM landed_files f JOIN expected_columns e ON e.source = f.source
),
joined AS (
    SELECT coalesce(e.file_name, x.file_name) AS file_name,
           coalesce(e.source, x.source) AS source,
           coalesce(e.column_name, x.column_name) AS column_name,
           e.expected_position, x.found_position
    FROM expected e
    FULL OUTER JOIN found x
      ON e.file_name = x.file_name AND e.source = x.source AND e.column_name = x.column_name
)
SELECT file_name, source, column_name,
       CASE WHEN found_position IS NULL THEN 'missing'
            WHEN expected_position IS NULL THEN 'extra'
            ELSE 'moved' END AS issue,
       expected_position, found_position
FROM joined
WHERE found_position IS NULL OR expected_position IS NULL OR found_position <> expected_position
