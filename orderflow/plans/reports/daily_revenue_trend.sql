WITH placed AS (
    SELECT sales_order_id, customer_id, order_date::DATE AS placed_on,
           sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)) AS amount
    FROM order_headers LEFT JOIN order_details USING (sales_order_id)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(placed_on), max(placed_on), INTERVAL 1 DAY))::DATE
           AS order_day
    FROM placed
)
SELECT order_day, count(*) FILTER (placed_on = order_day) AS order_count,
       coalesce(sum(amount) FILTER (placed_on = order_day), 0) AS revenue,
       coalesce(sum(amount) FILTER (placed_on > order_day - 7), 0) AS revenue_7d,
       count(DISTINCT customer_id) FILTER (placed_on > order_day - 7) AS customers_7d,
       coalesce(sum(amount) FILTER (placed_on >= date_trunc('month', order_day)), 0) AS revenue_mtd
FROM calendar LEFT JOIN placed ON placed_on BETWEEN order_day - 31 AND order_day
GROUP BY order_day
