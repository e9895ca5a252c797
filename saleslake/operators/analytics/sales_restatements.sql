-- Monthly sales as reported after each batch, computed anew from all rows up to it.
WITH batches AS (SELECT batch_id AS as_of FROM order_feed UNION SELECT batch_id FROM order_item_feed),
dated AS (
    SELECT as_of, order_id, min(order_purchase_timestamp) AS purchased
    FROM batches JOIN order_feed ON batch_id <= as_of
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT as_of, order_id, price,
           row_number() OVER (
               PARTITION BY as_of, order_id, product_id
               ORDER BY order_item_id ASC NULLS LAST, seller_id, price, freight_value ASC NULLS LAST) AS pick
    FROM batches JOIN order_item_feed ON batch_id <= as_of
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0
),
months AS (
    SELECT CAST(date_trunc('month', timezone('UTC', purchased)) AS DATE) AS period_start, as_of,
           sum(coalesce(CAST(nullif(CAST(price AS VARCHAR), 'nan') AS DECIMAL(18,2)), 0)) AS sales
    FROM lines JOIN dated USING (as_of, order_id)
    WHERE pick = 1
    GROUP BY ALL
),
every_report AS (
    SELECT m.period_start, b.as_of, coalesce(s.sales, 0) AS sales
    FROM (SELECT DISTINCT period_start FROM months) m CROSS JOIN batches b
    LEFT JOIN months s ON s.period_start = m.period_start AND s.as_of = b.as_of
),
compared AS (
    SELECT period_start, as_of AS batch_id, sales,
           sales - coalesce(lag(sales) OVER (PARTITION BY period_start ORDER BY as_of), 0) AS change
    FROM every_report
)
SELECT period_start, batch_id, CAST(sales AS DECIMAL(28,2)) AS sales, CAST(change AS DECIMAL(28,2)) AS change
FROM compared WHERE change <> 0
