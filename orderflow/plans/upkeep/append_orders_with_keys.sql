WITH headers AS (
    SELECT sales_order_id AS source_id,
           row_number() OVER (ORDER BY sales_order_id) + coalesce(greatest(
               (SELECT max(sales_order_id) FROM order_headers),
               (SELECT max(sales_order_id) FROM order_details)), 0) AS new_id
    FROM (SELECT DISTINCT sales_order_id FROM order_header_feed WHERE op = 'insert')
), lines AS (
    SELECT sales_order_detail_id AS source_id, arg_max(sales_order_id, change_id) AS source_order
    FROM order_detail_feed WHERE op = 'insert' GROUP BY ALL
)
SELECT 'order_headers' AS table_name, source_id, new_id, new_id AS new_order_id FROM headers
UNION ALL
SELECT 'order_details', l.source_id,
       row_number() OVER (ORDER BY l.source_id)
           + (SELECT coalesce(max(sales_order_detail_id), 0) FROM order_details),
       h.new_id
FROM lines l JOIN headers h ON h.source_id = l.source_order
