-- Item lines priced ten times above or below the median price of their SKU, or not a number.
WITH items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
           arg_min(source_file, (landed_at, source_file)) AS source_file
    FROM order_item_feed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0
    GROUP BY ALL
), usual AS (
    SELECT product_id, median(price) AS usual_price FROM items WHERE NOT isnan(price) GROUP BY product_id HAVING count(*) >= 5
)
SELECT order_id, order_item_id, product_id, seller_id, price, usual_price, source_file
FROM items JOIN usual USING (product_id)
WHERE isnan(price) OR price > 10 * usual_price OR price < usual_price / 10
