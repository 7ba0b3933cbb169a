WITH paths AS (
    SELECT sales_order_id, arg_max(customer_id, change_id) AS customer_id,
           CASE WHEN arg_max(op, change_id) = 'delete' THEN 'cancelled'
                WHEN arg_max(status, change_id) = 1 THEN 'pending'
                WHEN arg_max(status, change_id) = 5 THEN 'shipped'
                ELSE 'other' END AS outcome,
           min(changed_at) FILTER (op = 'insert') AS created_at,
           min(changed_at) FILTER (op <> 'delete' AND status = 5) AS shipped_at,
           max(changed_at) FILTER (op = 'delete') AS cancelled_at,
           count(DISTINCT change_id) FILTER (op = 'update_after') AS updates
    FROM order_header_feed
    WHERE op IN ('insert', 'update_after', 'delete')
    GROUP BY sales_order_id
)
SELECT *, (epoch_us(CASE outcome WHEN 'cancelled' THEN cancelled_at
       WHEN 'shipped' THEN shipped_at END)
           - epoch_us(created_at)) // 1000000 AS seconds_open
FROM paths
