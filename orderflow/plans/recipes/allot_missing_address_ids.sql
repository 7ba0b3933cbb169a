WITH taken AS (
    SELECT address_id FROM addresses
    UNION ALL SELECT address_id FROM customer_addresses
    UNION ALL SELECT greatest(ship_to_address_id, bill_to_address_id) FROM order_headers
)
SELECT customer_id,
       row_number() OVER (ORDER BY customer_id)
           + (SELECT coalesce(max(address_id), 0) FROM taken)
           AS address_id
FROM customer_profiles
WHERE customer_id NOT IN (SELECT customer_id
    FROM customer_addresses JOIN addresses USING (address_id))
