SELECT l.change_id AS line_change_id, h.change_id AS header_change_id, l.sales_order_id,
       sales_order_detail_id, customer_id, order_date, product_id,
       round(order_qty * unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4) AS line_amount
FROM (SELECT DISTINCT * FROM order_detail_feed WHERE op = 'insert') l
LEFT JOIN (SELECT DISTINCT * FROM order_header_feed WHERE op = 'insert') h
       ON h.sales_order_id = l.sales_order_id
      AND h.changed_at BETWEEN l.changed_at - INTERVAL 5 MINUTE AND l.changed_at + INTERVAL 5 MINUTE
