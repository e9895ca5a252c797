-- Tables written by one full refresh with their row counts.
WITH bronze_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
bronze_items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM order_item_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0
),
order_lines AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           o.order_approved_at, o.order_delivered_carrier_date,
           o.order_delivered_customer_date, o.order_estimated_delivery_date,
           i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
           i.price, i.freight_value
    FROM bronze_orders o
    JOIN bronze_items i ON o.order_id = i.order_id
),
ranked_lines AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id, product_id
               ORDER BY order_item_id ASC NULLS LAST, seller_id ASC NULLS LAST,
                        price ASC NULLS LAST, freight_value ASC NULLS LAST,
                        order_purchase_timestamp ASC NULLS LAST, customer_id ASC NULLS LAST,
                        order_status ASC NULLS LAST) AS survivor_rank
    FROM order_lines
    WHERE price > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL
      AND seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
fact AS (
    SELECT order_id AS invoice_id,
           seller_id AS distributor_id,
           customer_id AS retailer_id,
           product_id AS sku_id,
           CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS invoice_date,
           CAST(1 AS INTEGER) AS quantity,
           CAST(nullif(CAST(price + freight_value AS VARCHAR), 'nan') AS DECIMAL(18,2)) AS gross_amount,
           CAST(nullif(CAST(price AS VARCHAR), 'nan') AS DECIMAL(18,2)) AS net_amount,
           CAST(nullif(CAST(price AS VARCHAR), 'nan') AS DECIMAL(18,2)) AS sales_value,
           order_status AS channel,
           current_timestamp AS processing_ts
    FROM ranked_lines
    WHERE survivor_rank = 1
),
retailers AS (
    SELECT retailer_id, city, region
    FROM (
        SELECT retailer_id, city, region,
               row_number() OVER (PARTITION BY retailer_id
                                  ORDER BY city ASC NULLS LAST, region ASC NULLS LAST) AS pick
        FROM (
            SELECT customer_id AS retailer_id, lower(trim(customer_city, ' ')) AS city, upper(trim(customer_state, ' ')) AS region
            FROM customer_feed
            WHERE customer_id IS NOT NULL
        ) std
    ) ranked
    WHERE pick = 1
),
distributors AS (
    SELECT distributor_id, city, region
    FROM (
        SELECT distributor_id, city, region,
               row_number() OVER (PARTITION BY distributor_id
                                  ORDER BY city ASC NULLS LAST, region ASC NULLS LAST) AS pick
        FROM (
            SELECT seller_id AS distributor_id, lower(trim(seller_city, ' ')) AS city, upper(trim(seller_state, ' ')) AS region
            FROM seller_feed
            WHERE seller_id IS NOT NULL
        ) std
    ) ranked
    WHERE pick = 1
),
skus AS (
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
),
audit_groups AS (
    SELECT DISTINCT 'customers' AS source, batch_id FROM customer_feed
    UNION ALL
    SELECT DISTINCT 'orders' AS source, batch_id FROM order_feed
    UNION ALL
    SELECT DISTINCT 'order_items' AS source, batch_id FROM order_item_feed
    UNION ALL
    SELECT DISTINCT 'payments' AS source, batch_id FROM payment_feed
    UNION ALL
    SELECT DISTINCT 'products' AS source, batch_id FROM product_feed
    UNION ALL
    SELECT DISTINCT 'sellers' AS source, batch_id FROM seller_feed
)
SELECT 'customers_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customer_feed WHERE customer_id IS NOT NULL)) AS row_count
UNION ALL
SELECT 'customers_quarantine', 'bronze_quarantine', (SELECT count(*) FROM customer_feed WHERE customer_id IS NULL)
UNION ALL
SELECT 'orders_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)) AS row_count
UNION ALL
SELECT 'orders_quarantine', 'bronze_quarantine', (SELECT count(*) FROM order_feed WHERE order_id IS NULL OR customer_id IS NULL)
UNION ALL
SELECT 'order_items_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0)) AS row_count
UNION ALL
SELECT 'order_items_quarantine', 'bronze_quarantine', (SELECT count(*) FROM order_item_feed WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price <= 0)
UNION ALL
SELECT 'payments_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payment_feed WHERE order_id IS NOT NULL AND payment_value > 0)) AS row_count
UNION ALL
SELECT 'payments_quarantine', 'bronze_quarantine', (SELECT count(*) FROM payment_feed WHERE order_id IS NULL OR payment_value <= 0)
UNION ALL
SELECT 'products_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT product_id, product_category_name FROM product_feed WHERE product_id IS NOT NULL)) AS row_count
UNION ALL
SELECT 'products_quarantine', 'bronze_quarantine', (SELECT count(*) FROM product_feed WHERE product_id IS NULL)
UNION ALL
SELECT 'sellers_raw' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM seller_feed WHERE seller_id IS NOT NULL)) AS row_count
UNION ALL
SELECT 'sellers_quarantine', 'bronze_quarantine', (SELECT count(*) FROM seller_feed WHERE seller_id IS NULL)
UNION ALL
SELECT 'silver_retailer_master' AS table_name, 'silver' AS quality, (SELECT count(*) FROM retailers) AS row_count
UNION ALL SELECT 'silver_distributor_master', 'silver', (SELECT count(*) FROM distributors)
UNION ALL SELECT 'silver_sku_master', 'silver', (SELECT count(*) FROM skus)
UNION ALL SELECT 'silver_sales_transactions', 'silver', (SELECT count(*) FROM fact)
UNION ALL SELECT 'silver_quarantine_sales', 'silver_quarantine',
    (SELECT count(*) FROM order_lines WHERE price <= 0 OR order_id IS NULL OR product_id IS NULL OR seller_id IS NULL)
UNION ALL SELECT 'kpi_monthly', 'gold', (SELECT count(DISTINCT date_trunc('month', invoice_date)) FROM fact)
UNION ALL SELECT 'reconcile_rows', 'gold', 6
UNION ALL SELECT 'run_audit', 'audit', (SELECT count(*) FROM audit_groups)
