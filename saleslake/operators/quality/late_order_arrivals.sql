-- Per landed order batch: rows landing more than a week after their latest event.
WITH dated AS (
    SELECT batch_id,
           CAST(strptime(right(batch_id, 8), '%Y%m%d') AS DATE)
             - CAST(timezone('UTC', greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date)) AS DATE) AS delay_days
    FROM order_feed
)
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE delay_days > 7) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM dated
GROUP BY batch_id
