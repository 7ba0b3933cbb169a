SELECT sales_order_id, sub_total, round(sub_total * 0.08, 2)::DECIMAL(19, 4) AS tax_amt,
       round(sub_total * 0.025, 2)::DECIMAL(19, 4) AS freight
FROM order_headers
