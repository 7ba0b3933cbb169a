SELECT 'order_headers' AS table_name, sales_order_id::VARCHAR AS row_key
FROM order_headers WHERE status = 1
UNION ALL SELECT 'products', product_id::VARCHAR FROM products WHERE list_price > 0
UNION ALL
SELECT 'customer_profiles', customer_id::VARCHAR
FROM customer_profiles WHERE sales_person IS NOT NULL
