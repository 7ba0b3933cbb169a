WITH matched AS (
    SELECT o.change_id, o.sales_order_id, o.customer_id, v.change_id AS version_change_id, v.op,
           v.sales_person, v.phone,
           coalesce(v.captured_at > o.captured_at, false) AS version_came_late
    FROM order_header_feed o
    LEFT JOIN (SELECT * FROM customer_feed WHERE op IN ('insert', 'update_after', 'delete')) v
           ON v.customer_id = o.customer_id AND v.changed_at <= o.order_date
    WHERE o.op = 'insert'
    QUALIFY row_number() OVER (
        PARTITION BY o.change_id ORDER BY v.changed_at DESC, v.change_id DESC
    ) = 1
)
SELECT change_id, sales_order_id, m.customer_id,
       CASE WHEN op = 'delete' THEN 'deleted'
            WHEN op IS NULL AND p.customer_id IS NULL THEN 'unknown'
            ELSE 'known' END AS customer_state,
       CASE WHEN op IS NULL THEN p.sales_person WHEN op <> 'delete' THEN m.sales_person END
           AS sales_person,
       CASE WHEN op IS NULL THEN p.phone WHEN op <> 'delete' THEN m.phone END AS phone,
       version_change_id, version_came_late
FROM matched m LEFT JOIN customer_profiles p ON p.customer_id = m.customer_id
