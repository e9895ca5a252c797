-- Distributor master after merging every landed seller file: newest landing wins.
WITH updates AS (
    SELECT seller_id AS distributor_id, lower(trim(seller_city, ' ')) AS city, upper(trim(seller_state, ' ')) AS region,
           landed_at AS updated_at
    FROM seller_feed
    WHERE seller_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY distributor_id
                                 ORDER BY updated_at DESC NULLS LAST, city ASC NULLS LAST,
                                          region ASC NULLS LAST) AS pick
    FROM updates
)
SELECT distributor_id, city, region, updated_at FROM ranked WHERE pick = 1
