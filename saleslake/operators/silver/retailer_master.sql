-- silver_retailer_master: one standardised row per retailer_id.
WITH retailers AS (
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
)
SELECT retailer_id, city, region FROM retailers
