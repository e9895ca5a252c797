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
