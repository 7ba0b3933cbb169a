SELECT 'customer_profiles' AS table_name, count(*) AS row_count FROM customer_profiles
UNION ALL SELECT 'addresses' AS table_name, count(*) AS row_count FROM addresses
UNION ALL SELECT 'customer_addresses' AS table_name, count(*) AS row_count FROM customer_addresses
UNION ALL SELECT 'product_categories' AS table_name, count(*) AS row_count FROM product_categories
UNION ALL SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'order_headers' AS table_name, count(*) AS row_count FROM order_headers
UNION ALL SELECT 'order_details' AS table_name, count(*) AS row_count FROM order_details
