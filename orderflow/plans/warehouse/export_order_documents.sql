SELECT sales_order_id, order_date, order_comment, postal_code AS ship_postal_code,
       count(product_id) AS line_count,
       coalesce(string_agg(product_id::VARCHAR, ',' ORDER BY sales_order_detail_id), '')
           AS product_ids,
       coalesce(sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)), 0) AS line_total
FROM order_headers
LEFT JOIN order_details USING (sales_order_id)
LEFT JOIN addresses ON address_id = ship_to_address_id
GROUP BY ALL
