WITH gaps AS (
    SELECT lag(sales_order_id) OVER ids + 1 AS gap_start, sales_order_id - 1 AS gap_end,
           lag(order_date) OVER ids AS previous_order_date, order_date AS next_order_date
    FROM order_headers
    WINDOW ids AS (ORDER BY sales_order_id)
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids, previous_order_date,
       next_order_date, count(sales_order_id) AS stranded_lines
FROM gaps LEFT JOIN order_details ON sales_order_id BETWEEN gap_start AND gap_end
GROUP BY ALL
