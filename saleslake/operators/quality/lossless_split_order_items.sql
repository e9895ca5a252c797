-- Every order_items feed row, accepted or rejected with all failed rules listed.
WITH tagged AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, source_file,
           concat_ws(',', CASE WHEN order_id IS NULL THEN 'order_id_null' END,
                  CASE WHEN product_id IS NULL THEN 'product_id_null' END,
                  CASE WHEN seller_id IS NULL THEN 'seller_id_null' END,
                  CASE WHEN price IS NULL OR price <= 0 THEN 'price_not_positive' END) AS rules
    FROM order_item_feed
)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, source_file,
       CASE WHEN rules <> '' THEN rules END AS failed_rules,
       rules = '' AS accepted
FROM tagged
