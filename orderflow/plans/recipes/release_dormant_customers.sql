SELECT * REPLACE (NULL::VARCHAR AS sales_person, TIMESTAMP '2025-01-01' AS modified_date)
FROM customer_profiles c
WHERE c.sales_person IS NOT NULL AND customer_id IN (
    SELECT customer_id FROM order_headers
    GROUP BY customer_id HAVING max(order_date) < TIMESTAMP '2025-01-01' - INTERVAL 365 DAY
)
