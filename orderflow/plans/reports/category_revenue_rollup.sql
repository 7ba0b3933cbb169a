WITH RECURSIVE subtree(top, member) AS (
    SELECT product_category_id, product_category_id FROM product_categories
    UNION
    SELECT top, product_category_id
    FROM subtree JOIN product_categories ON parent_product_category_id = member
), sold AS (
    SELECT top, member, product_id, sales_order_id,
           round(order_qty * unit_price * (1 - unit_price_discount), 4) AS amount
    FROM subtree
    LEFT JOIN products ON product_category_id = member
    LEFT JOIN order_details USING (product_id)
)
SELECT top AS product_category_id, count(DISTINCT member) AS subtree_size,
       count(DISTINCT product_id) AS product_count, count(DISTINCT sales_order_id) AS order_count,
       coalesce(sum(amount) FILTER (member = top), 0) AS own_revenue,
       coalesce(sum(amount), 0) AS revenue
FROM sold
GROUP BY top
