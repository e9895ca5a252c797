-- Every orders feed row, accepted or rejected with all failed rules listed.
WITH tagged AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, source_file,
           concat_ws(',', CASE WHEN order_id IS NULL THEN 'order_id_null' END,
                  CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
                  CASE WHEN order_purchase_timestamp IS NULL THEN 'purchase_time_null' END) AS rules
    FROM order_feed
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, source_file,
       CASE WHEN rules <> '' THEN rules END AS failed_rules,
       rules = '' AS accepted
FROM tagged
