WITH stamps AS (
    SELECT 'customer_profiles' AS table_name, customer_id::VARCHAR AS row_key, modified_date
    FROM customer_profiles
    UNION ALL SELECT 'addresses', address_id::VARCHAR, modified_date FROM addresses
    UNION ALL
    SELECT 'customer_addresses', customer_id || '/' || address_id, modified_date
    FROM customer_addresses
    UNION ALL SELECT 'order_headers', sales_order_id::VARCHAR, modified_date FROM order_headers
    UNION ALL
    SELECT 'order_details', sales_order_detail_id::VARCHAR, modified_date FROM order_details
)
SELECT *, max(modified_date) OVER (PARTITION BY table_name) AS next_mark
FROM stamps
WHERE modified_date > TIMESTAMP '2024-10-01' AND modified_date <= TIMESTAMP '2024-12-01'
