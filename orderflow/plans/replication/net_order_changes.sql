WITH deciding AS (
    SELECT DISTINCT *, changed_at::DATE AS change_day FROM order_header_feed
    WHERE op IN ('insert', 'update_after', 'delete')
), days AS (
    SELECT *, count(*) OVER same_day AS changes,
           arg_min(op, change_id) OVER same_day <> 'insert' AS existed,
           op <> 'delete' AS remains
    FROM deciding
    WINDOW same_day AS (PARTITION BY sales_order_id, change_day)
    QUALIFY change_id = max(change_id) OVER same_day
)
SELECT sales_order_id, change_day,
       CASE WHEN NOT existed THEN 'insert' WHEN remains THEN 'update' ELSE 'delete' END AS net_op,
       changes, change_id AS last_change_id, customer_id, status, sub_total, modified_date
FROM days
WHERE existed OR remains
