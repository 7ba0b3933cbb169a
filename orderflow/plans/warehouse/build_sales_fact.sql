SELECT sales_order_detail_id, sales_order_id, order_date::DATE AS order_day, status, customer_id,
       sales_person, product_id, product_name, category_name, city AS ship_city,
       country_region AS ship_country, order_qty,
       round(order_qty * unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4) AS line_amount
FROM order_details
JOIN order_headers USING (sales_order_id)
LEFT JOIN customer_profiles USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN product_categories USING (product_category_id)
LEFT JOIN addresses ON address_id = ship_to_address_id
