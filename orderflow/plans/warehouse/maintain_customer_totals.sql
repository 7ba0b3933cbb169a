WITH merged AS (
    SELECT * FROM (
        SELECT * FROM order_headers
        UNION ALL BY NAME
        SELECT * FROM order_header_feed WHERE op IN ('insert', 'update_after', 'delete')
    )
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op IS DISTINCT FROM 'delete'
)
SELECT customer_id, count(*) AS order_count, count(*) FILTER (status = 1) AS pending_orders,
       count(*) FILTER (status = 5) AS shipped_orders, sum(sub_total) AS total_value,
       max(sub_total) AS largest_order, max(order_date) AS last_order_date
FROM merged
GROUP BY customer_id
