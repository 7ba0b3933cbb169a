WITH counted AS (
    SELECT time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18]))
           AS window_start,
           coalesce(product_category_id, -1) AS product_category_id,
           if(op IN ('insert', 'update_after'), 1, -1)::TINYINT AS direction, order_qty,
           round(order_qty * unit_price * (1 - unit_price_discount), 4) AS amount
    FROM (SELECT DISTINCT * FROM order_detail_feed) LEFT JOIN products USING (product_id)
    WHERE op IN ('insert', 'update_before', 'update_after', 'delete')
)
SELECT window_start, product_category_id, count(*) AS changes,
       sum(direction::INT * order_qty)::BIGINT AS net_units, sum(direction * amount) AS net_revenue
FROM counted
GROUP BY ALL
