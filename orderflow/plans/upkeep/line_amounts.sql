WITH priced AS (
    SELECT *, order_qty * unit_price AS gross,
           round(order_qty * unit_price * (1 - unit_price_discount), 4) AS net
    FROM order_details
)
SELECT sales_order_detail_id, sales_order_id,
       gross::DECIMAL(19, 4) AS gross_amount,
       (gross - net)::DECIMAL(19, 4) AS discount_amount,
       net::DECIMAL(19, 4) AS line_amount
FROM priced
