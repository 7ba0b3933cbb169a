WITH ordered AS (
    SELECT *, lag(ship_to_address_id) OVER (ORDER BY sales_order_id) AS previous_address
    FROM order_headers
)
SELECT sales_order_id, customer_id, ship_to_address_id,
       CASE WHEN ship_to_address_id NOT IN (SELECT address_id FROM addresses) THEN 'unknown_address'
            WHEN customer_id NOT IN (SELECT customer_id FROM customer_addresses)
                THEN 'customer_without_address'
            ELSE 'not_own_address' END AS reason,
       coalesce(previous_address = ship_to_address_id, false) AS same_as_previous,
       (SELECT count(*) FROM customer_addresses WHERE address_id = ship_to_address_id)
           AS linked_customers
FROM ordered o
WHERE ship_to_address_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM customer_addresses l
    WHERE l.customer_id = o.customer_id AND l.address_id = o.ship_to_address_id
)
