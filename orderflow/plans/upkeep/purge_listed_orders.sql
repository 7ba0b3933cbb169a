SELECT sales_order_id, status, count(sales_order_detail_id) AS line_count
FROM order_headers FULL JOIN order_details USING (sales_order_id)
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM order_header_feed WHERE op = 'delete')
GROUP BY ALL
