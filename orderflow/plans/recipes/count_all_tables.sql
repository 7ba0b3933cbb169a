SELECT (SELECT count(*) FROM customer_profiles) AS customer_profiles,
       (SELECT count(*) FROM addresses) AS addresses,
       (SELECT count(*) FROM customer_addresses) AS customer_addresses,
       (SELECT count(*) FROM product_categories) AS product_categories,
       (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM order_headers) AS order_headers,
       (SELECT count(*) FROM order_details) AS order_details,
       (SELECT count(*) FROM customer_feed) AS customer_feed,
       (SELECT count(*) FROM order_header_feed) AS order_header_feed,
       (SELECT count(*) FROM order_detail_feed) AS order_detail_feed,
       (SELECT count(*) FROM address_messages) AS address_messages,
       (SELECT count(*) FROM order_requests) AS order_requests
