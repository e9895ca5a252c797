-- Invoices, repeat months and sales of each buyer, whose accounts are linked through shared buyer ids.
WITH RECURSIVE bronze_orders AS (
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
), links AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM customer_feed
    WHERE regexp_matches(customer_id, '[^\s\v\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{3000}]')
      AND regexp_matches(customer_unique_id, '[^\s\v\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{3000}]')
), reached AS (
    SELECT customer_id AS account, customer_id AS other FROM links
    UNION
    SELECT r.account, b.customer_id
    FROM reached r JOIN links a ON a.customer_id = r.other JOIN links b USING (customer_unique_id)
), buyers AS (
    SELECT account, min(other) AS buyer_id, count(DISTINCT other) AS accounts FROM reached GROUP BY account
), sold AS (
    SELECT coalesce(buyer_id, retailer_id) AS buyer_id, coalesce(accounts, 1) AS accounts, f.*
    FROM fact f LEFT JOIN buyers ON account = retailer_id
), months AS (
    SELECT buyer_id, date_trunc('month', invoice_date) AS m, count(DISTINCT invoice_id) AS n FROM sold GROUP BY ALL
)
SELECT buyer_id, accounts, count(DISTINCT invoice_id) AS invoices, min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice,
       (SELECT count(*) FROM months WHERE months.buyer_id = sold.buyer_id AND n > 1) AS repeat_months,
       CAST(sum(sales_value) AS DECIMAL(28,2)) AS sales
FROM sold GROUP BY buyer_id, accounts
