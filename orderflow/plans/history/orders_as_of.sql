WITH headers AS (
    SELECT * FROM (
        SELECT * FROM order_headers
        UNION ALL BY NAME
        SELECT * FROM order_header_feed
        WHERE op IN ('insert', 'update_after', 'delete')
          AND changed_at <= TIMESTAMP '2025-01-15 12:00:00'
    )
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op IS DISTINCT FROM 'delete'
), lines AS (
    SELECT * FROM (
        SELECT * FROM order_details
        UNION ALL BY NAME
        SELECT * FROM order_detail_feed
        WHERE op IN ('insert', 'update_after', 'delete')
          AND changed_at <= TIMESTAMP '2025-01-15 12:00:00'
    )
    QUALIFY row_number() OVER (
        PARTITION BY sales_order_detail_id ORDER BY change_id DESC NULLS LAST
    ) = 1 AND op IS DISTINCT FROM 'delete'
)
SELECT sales_order_id, customer_id, status, revision_number, ship_date,
       count(sales_order_detail_id) AS line_count,
       coalesce(sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)), 0) AS line_total
FROM headers LEFT JOIN lines USING (sales_order_id)
GROUP BY ALL
