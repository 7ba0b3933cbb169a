WITH foreign_keys(child_table, child_column, parent) AS (
    VALUES ('customer_addresses', 'customer_id', 'customer'),
           ('order_headers', 'customer_id', 'customer'),
           ('customer_addresses', 'address_id', 'address'),
           ('order_headers', 'ship_to_address_id', 'address'),
           ('order_headers', 'bill_to_address_id', 'address'),
           ('order_details', 'sales_order_id', 'order'),
           ('order_details', 'product_id', 'product'),
           ('products', 'product_category_id', 'category'),
           ('product_categories', 'parent_product_category_id', 'category')
), pointers(child_table, child_column, id, is_row) AS (
    SELECT 'customer_addresses', unnest(['customer_id', 'address_id']),
           unnest([customer_id, address_id]), true
    FROM customer_addresses
    UNION ALL
    SELECT 'order_headers', unnest(['customer_id', 'ship_to_address_id', 'bill_to_address_id']),
           unnest([customer_id, ship_to_address_id, bill_to_address_id]), true
    FROM order_headers
    UNION ALL
    SELECT 'order_details', unnest(['sales_order_id', 'product_id']),
           unnest([sales_order_id, product_id]), true
    FROM order_details
    UNION ALL SELECT 'products', 'product_category_id', product_category_id, true FROM products
    UNION ALL
    SELECT 'product_categories', 'parent_product_category_id', parent_product_category_id, true
    FROM product_categories
), targets(parent, id, found) AS (
    SELECT 'customer', customer_id, true FROM customer_profiles
    UNION ALL SELECT 'address', address_id, true FROM addresses
    UNION ALL SELECT 'order', sales_order_id, true FROM order_headers
    UNION ALL SELECT 'product', product_id, true FROM products
    UNION ALL SELECT 'category', product_category_id, true FROM product_categories
)
SELECT child_table, child_column, count(is_row) AS child_rows,
       count(is_row) - count(id) AS null_rows,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS missing_keys,
       min(id) FILTER (found IS NULL) AS first_missing_key
FROM foreign_keys
LEFT JOIN pointers USING (child_table, child_column)
LEFT JOIN targets USING (parent, id)
GROUP BY ALL
