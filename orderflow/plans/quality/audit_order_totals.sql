WITH totals AS (
    SELECT sales_order_id, order_date, sub_total, count(sales_order_detail_id) AS line_count,
           coalesce(sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)), 0)
               AS computed
    FROM order_headers LEFT JOIN order_details USING (sales_order_id)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN line_count = 0 THEN 'without_lines'
           WHEN sub_total = computed THEN 'matching'
                   WHEN sub_total = 0 THEN 'unpriced' WHEN sub_total > computed THEN 'overstated'
                   ELSE 'understated' END AS verdict
    FROM totals
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       count(*) FILTER (verdict = 'without_lines') AS without_lines,
       count(*) FILTER (verdict = 'matching') AS matching,
       count(*) FILTER (verdict = 'unpriced') AS unpriced,
       count(*) FILTER (verdict = 'overstated') AS overstated,
       count(*) FILTER (verdict = 'understated') AS understated,
       sum(sub_total) AS stored_total, sum(computed) AS computed_total,
       max(abs(sub_total - computed)) AS largest_gap
FROM judged
GROUP BY ALL
