WITH totals AS (
    SELECT sales_order_id, revision_number, count(sales_order_detail_id) AS line_count,
           coalesce(sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)), 0)
               ::DECIMAL(19, 4) AS sub_total
    FROM order_headers LEFT JOIN order_details USING (sales_order_id)
    GROUP BY ALL
)
SELECT *, round(sub_total * 0.08, 2)::DECIMAL(19, 4) AS tax_amt,
       round(sub_total * 0.025, 2)::DECIMAL(19, 4) AS freight,
       TIMESTAMP '2025-01-01' AS modified_date
FROM totals
