WITH headers AS (
    SELECT * FROM (
        SELECT * FROM order_headers
        UNION ALL BY NAME
        SELECT * FROM order_header_feed WHERE op IN ('insert', 'update_after', 'delete')
    )
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op IS DISTINCT FROM 'delete'
), lines AS (
    SELECT * FROM (
        SELECT * FROM order_details
        UNION ALL BY NAME
        SELECT * FROM order_detail_feed WHERE op IN ('insert', 'update_after', 'delete')
    )
    QUALIFY row_number() OVER (
        PARTITION BY sales_order_detail_id ORDER BY change_id DESC NULLS LAST
    ) = 1 AND op IS DISTINCT FROM 'delete'
)
SELECT product_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       sum(order_qty)::BIGINT AS units,
       sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)) AS revenue
FROM lines JOIN headers USING (sales_order_id)
WHERE status = 5
GROUP BY ALL
