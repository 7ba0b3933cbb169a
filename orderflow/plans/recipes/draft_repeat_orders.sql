SELECT customer_id, ship_to_address_id, ship_method, TIMESTAMP '2025-01-01' AS order_date,
       0 AS revision_number, TIMESTAMP '2025-01-13' AS due_date, NULL::TIMESTAMP AS ship_date,
       1 AS status, true AS online_order_flag, ship_to_address_id AS bill_to_address_id,
       'Simulated order' AS order_comment, TIMESTAMP '2025-01-01' AS modified_date
FROM order_headers h
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY h.order_date DESC,
    sales_order_id DESC) = 1
