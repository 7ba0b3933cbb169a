WITH sales AS (
    SELECT date_trunc('quarter', order_date)::DATE AS order_quarter, product_category_id,
           product_id,
           product_name, sum(order_qty)::BIGINT AS units,
           sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)) AS revenue
    FROM order_details JOIN order_headers USING (sales_order_id) JOIN products USING (product_id)
    WHERE status = 5 AND product_category_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_quarter, product_category_id,
       row_number() OVER (
           PARTITION BY order_quarter, product_category_id ORDER BY revenue DESC, product_id
       )::INT AS sales_rank,
       product_id, product_name, units, revenue
FROM sales
QUALIFY sales_rank <= 3
