SELECT 'customer_profiles' AS table_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_keys FROM customer_profiles
UNION ALL
SELECT 'addresses' AS table_name, count(*) AS row_count,
       count(DISTINCT address_id) AS distinct_keys FROM addresses
UNION ALL
SELECT 'customer_addresses' AS table_name, count(*) AS row_count,
       count(DISTINCT (customer_id, address_id)) AS distinct_keys FROM customer_addresses
UNION ALL
SELECT 'product_categories' AS table_name, count(*) AS row_count,
       count(DISTINCT product_category_id) AS distinct_keys FROM product_categories
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count,
       count(DISTINCT product_id) AS distinct_keys FROM products
UNION ALL
SELECT 'order_headers' AS table_name, count(*) AS row_count,
       count(DISTINCT sales_order_id) AS distinct_keys FROM order_headers
UNION ALL
SELECT 'order_details' AS table_name, count(*) AS row_count,
       count(DISTINCT sales_order_detail_id) AS distinct_keys FROM order_details
