WITH product AS (
    SELECT product_id, CASE
        WHEN list_price < 0 THEN 'bad_value'
        WHEN product_category_id IS NOT NULL
         AND product_category_id NOT IN (SELECT product_category_id FROM product_categories)
            THEN 'missing_parent'
        ELSE 'accepted' END AS verdict
    FROM products
), header AS (
    SELECT sales_order_id, CASE
        WHEN ship_date < order_date OR (status = 5 AND ship_date IS NULL) THEN 'bad_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM customer_profiles)
          OR (ship_to_address_id IS NOT NULL
              AND ship_to_address_id NOT IN (SELECT address_id FROM addresses))
          OR (bill_to_address_id IS NOT NULL
              AND bill_to_address_id NOT IN (SELECT address_id FROM addresses))
            THEN 'missing_parent'
        ELSE 'accepted' END AS verdict
    FROM order_headers
), verdicts AS (
    SELECT 'customer_profiles' AS table_name, 'accepted' AS verdict FROM customer_profiles
    UNION ALL SELECT 'addresses', 'accepted' FROM addresses
    UNION ALL SELECT 'product_categories', 'accepted' FROM product_categories
    UNION ALL SELECT 'products', verdict FROM product
    UNION ALL SELECT 'order_headers', verdict FROM header
    UNION ALL
    SELECT 'customer_addresses',
           if(customer_id IN (SELECT customer_id FROM customer_profiles)
              AND address_id IN (SELECT address_id FROM addresses), 'accepted', 'missing_parent')
    FROM customer_addresses
    UNION ALL
    SELECT 'order_details', CASE
        WHEN order_qty < 1 OR unit_price < 0 OR unit_price_discount < 0 OR unit_price_discount > 1
            THEN 'bad_value'
        WHEN sales_order_id IN (SELECT sales_order_id FROM header WHERE verdict = 'accepted')
         AND product_id IN (SELECT product_id FROM product WHERE verdict = 'accepted')
            THEN 'accepted'
        ELSE 'missing_parent' END
    FROM order_details
)
SELECT table_name, count(verdict) AS rows_read,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'missing_parent') AS missing_parent
FROM unnest(['customer_profiles', 'addresses', 'customer_addresses', 'product_categories',
             'products', 'order_headers', 'order_details']) names(table_name)
LEFT JOIN verdicts USING (table_name)
GROUP BY ALL
