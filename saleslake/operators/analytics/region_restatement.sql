-- Monthly revenue by the retailer's region at the end of the day of sale and by its region today.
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
), history AS (
WITH landed AS (
    SELECT 'retailer' AS party, customer_id AS party_id, lower(trim(customer_city, ' ')) AS city,
           upper(trim(customer_state, ' ')) AS region, landed_at
    FROM customer_feed WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'distributor', seller_id, lower(trim(seller_city, ' ')), upper(trim(seller_state, ' ')), landed_at
    FROM seller_feed WHERE seller_id IS NOT NULL
), states AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (PARTITION BY party, party_id, landed_at
                               ORDER BY city NULLS LAST, region NULLS LAST) = 1
), starts AS (
    SELECT * FROM states
    WINDOW landings AS (PARTITION BY party, party_id ORDER BY landed_at)
    QUALIFY row_number() OVER landings = 1
         OR lag(city) OVER landings IS DISTINCT FROM city
         OR lag(region) OVER landings IS DISTINCT FROM region
)
SELECT party, party_id, city, region, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY party, party_id ORDER BY landed_at) AS valid_to
FROM starts
), regions AS (
    SELECT party_id, region, valid_from, row_number() OVER changes AS n,
           last_value(region) OVER (changes ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS region_now
    FROM history WHERE party = 'retailer'
    WINDOW changes AS (PARTITION BY party_id ORDER BY valid_from)
), sold AS (
    SELECT f.invoice_date, f.sales_value, r.region AS region_sold, r.region_now
    FROM fact f LEFT JOIN regions r ON r.party_id = f.retailer_id
        AND (r.n = 1 OR timezone('UTC', r.valid_from) < f.invoice_date + INTERVAL 1 DAY)
    QUALIFY row_number() OVER (PARTITION BY f.invoice_id, f.sku_id ORDER BY r.n DESC) = 1
)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS period_start, region_sold, region_now,
       CAST(sum(sales_value) AS DECIMAL(28,2)) AS revenue, count(*) AS fact_rows
FROM sold GROUP BY ALL
