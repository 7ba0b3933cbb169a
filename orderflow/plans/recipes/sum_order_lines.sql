SELECT sales_order_id, count(*) AS line_count,
       sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)) AS line_total
FROM order_details
GROUP BY sales_order_id
