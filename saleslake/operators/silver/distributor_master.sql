-- silver_distributor_master: one standardised row per distributor_id.
WITH distributors AS (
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
)
SELECT distributor_id, city, region FROM distributors
