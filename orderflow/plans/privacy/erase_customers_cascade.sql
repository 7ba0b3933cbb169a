WITH erased AS (
    SELECT customer_id FROM customer_feed
    WHERE op IN ('insert', 'update_after', 'delete')
    GROUP BY ALL HAVING arg_max(op, change_id) = 'delete'
), uses AS (
    SELECT customer_id, address_id FROM customer_addresses
    UNION ALL SELECT customer_id, ship_to_address_id FROM order_headers
    UNION ALL SELECT customer_id, bill_to_address_id FROM order_headers
)
SELECT 'customer_profiles' AS table_name, customer_id::VARCHAR AS row_key
FROM customer_profiles JOIN erased USING (customer_id)
UNION ALL
SELECT 'customer_addresses', customer_id || '/' || address_id
FROM customer_addresses JOIN erased USING (customer_id)
UNION ALL
SELECT 'order_headers', sales_order_id::VARCHAR FROM order_headers JOIN erased USING (customer_id)
UNION ALL
SELECT 'order_details', sales_order_detail_id::VARCHAR
FROM order_details JOIN order_headers USING (sales_order_id) JOIN erased USING (customer_id)
UNION ALL
SELECT 'addresses', address_id::VARCHAR
FROM addresses JOIN uses USING (address_id)
GROUP BY address_id HAVING bool_and(customer_id IN (SELECT customer_id FROM erased))
