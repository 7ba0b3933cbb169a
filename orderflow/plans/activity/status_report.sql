SELECT (SELECT count(*) FROM customer_profiles) AS total_customers,
       (SELECT count(*) FROM addresses) AS total_addresses,
       count(*) AS total_orders,
       count(*) FILTER (status = 1) AS pending_orders,
       count(*) FILTER (status = 5) AS shipped_orders,
       (SELECT count(*) FROM order_details) AS total_order_lines,
       TIMESTAMP '2025-01-01' AS reported_at
FROM order_headers
