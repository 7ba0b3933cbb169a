WITH openings AS (
    SELECT sales_order_id, customer_id, due_date, status FROM order_header_feed WHERE op = 'insert'
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id) = 1
), closings AS (
    SELECT sales_order_id, min(changed_at) AS closed_at FROM order_header_feed
    WHERE op = 'delete' OR (op = 'update_after' AND status <> 1)
    GROUP BY sales_order_id
)
SELECT sales_order_id, customer_id, due_date, closed_at
FROM openings LEFT JOIN closings USING (sales_order_id)
WHERE status = 1
  AND due_date < (SELECT max(changed_at) FROM order_header_feed)
  AND (closed_at IS NULL OR closed_at > due_date)
