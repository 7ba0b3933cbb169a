SELECT * FROM order_headers
WHERE status = 1 AND order_date < TIMESTAMP '2025-01-01' - INTERVAL 365 DAY
