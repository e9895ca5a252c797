-- Retailer master after merging every landed customer file: newest landing wins.
WITH updates AS (
    SELECT customer_id AS retailer_id, lower(trim(customer_city, ' ')) AS city, upper(trim(customer_state, ' ')) AS region,
           landed_at AS updated_at
    FROM customer_feed
    WHERE customer_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY retailer_id
                                 ORDER BY updated_at DESC NULLS LAST, city ASC NULLS LAST,
                                          region ASC NULLS LAST) AS pick
    FROM updates
)
SELECT retailer_id, city, region, updated_at FROM ranked WHERE pick = 1
