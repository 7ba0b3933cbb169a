WITH shipped AS (
    SELECT sales_order_id, customer_id,
           coalesce(lower(rtrim(a.country_region, ' ')), '(unknown)') AS country_region,
           coalesce(lower(rtrim(a.state_province, ' ')), '(unknown)') AS state_province,
           coalesce(lower(rtrim(a.city, ' ')), '(unknown)') AS city,
           round(order_qty * unit_price * (1 - unit_price_discount), 4) AS amount
    FROM order_headers
    LEFT JOIN order_details USING (sales_order_id)
    LEFT JOIN addresses a ON address_id = ship_to_address_id
    WHERE status = 5
)
SELECT CASE grouping(country_region, state_province, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS grain,
       country_region, state_province, city, count(DISTINCT sales_order_id) AS order_count,
       count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0) AS revenue
FROM shipped
GROUP BY ROLLUP (country_region, state_province, city)
