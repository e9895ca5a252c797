-- Monthly sales, invoices and average order value by retailer region.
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
enriched AS (
    SELECT f.invoice_id, f.sku_id, f.distributor_id, f.retailer_id, f.invoice_date,
           f.sales_value, f.channel,
           r.city AS retailer_city, r.region AS retailer_region,
           d.city AS distributor_city, d.region AS distributor_region,
           s.category
    FROM fact f
    LEFT JOIN retailers r ON f.retailer_id = r.retailer_id
    LEFT JOIN distributors d ON f.distributor_id = d.distributor_id
    LEFT JOIN skus s ON f.sku_id = s.sku_id
)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS period_start, retailer_region,
       sum(sales_value) AS sales,
       count(DISTINCT invoice_id) AS invoices,
       CAST(sum(sales_value) AS DOUBLE) / count(DISTINCT invoice_id) AS avg_order_value
FROM enriched
GROUP BY 1, 2
