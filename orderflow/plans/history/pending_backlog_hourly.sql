WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01', INTERVAL 1 HOUR))
        AS at_time
), changes AS (
    SELECT DISTINCT change_id, op, changed_at, sales_order_id, status, sub_total, due_date
    FROM order_header_feed WHERE op IN ('insert', 'update_after', 'delete')
), deciding AS (
    SELECT at_time, sales_order_id, max(change_id) AS change_id
    FROM hours JOIN changes ON changed_at <= at_time GROUP BY ALL
), pending AS (
    SELECT at_time, sub_total, due_date
    FROM deciding JOIN changes USING (change_id) WHERE op <> 'delete' AND status = 1
    UNION ALL
    SELECT at_time, sub_total, due_date
    FROM (SELECT *, unnest((SELECT list(at_time) FROM hours)) AS at_time
          FROM order_headers WHERE status = 1)
    ANTI JOIN deciding USING (at_time, sales_order_id)
)
SELECT at_time, count(sub_total) AS pending_orders, coalesce(sum(sub_total), 0) AS pending_value,
       count(*) FILTER (due_date < at_time) AS overdue_orders
FROM hours LEFT JOIN pending USING (at_time)
GROUP BY at_time
