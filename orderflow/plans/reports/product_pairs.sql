WITH members AS (
    SELECT sales_order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT sales_order_id, product_id FROM order_details)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_orders,
       a.holders AS orders_a, b.holders AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT sales_order_id) FROM members)
           / (a.holders::DOUBLE * b.holders) AS lift
FROM members a JOIN members b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 3
