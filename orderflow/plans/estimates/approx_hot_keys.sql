WITH used(column_name, key_value) AS (
    SELECT 'product_id', product_id FROM order_details
    UNION ALL SELECT 'customer_id', customer_id FROM order_headers
    UNION ALL SELECT 'ship_to_address_id', ship_to_address_id FROM order_headers
)
SELECT column_name, key_value, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total_rows
FROM used
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
QUALIFY estimated_rows * 200 >= total_rows
