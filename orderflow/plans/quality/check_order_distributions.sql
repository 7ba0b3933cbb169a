WITH buckets(measure_name, bucket_name, share) AS (
    SELECT 'lines', n::VARCHAR, 0.2::DOUBLE FROM range(1, 6) t(n)
    UNION ALL SELECT 'quantity', n::VARCHAR, 0.1 FROM range(1, 11) t(n)
    UNION ALL VALUES ('discount', '0.00', 0.8), ('discount', '0.10', 0.2)
    UNION ALL SELECT unnest(['lines', 'quantity', 'discount']), 'other', NULL
), cases(measure_name, bucket_name) AS (
    SELECT 'lines', if(count(order_qty) BETWEEN 1 AND 5, count(order_qty)::VARCHAR, 'other')
    FROM order_headers LEFT JOIN order_details USING (sales_order_id) GROUP BY sales_order_id
    UNION ALL
    SELECT 'quantity', if(order_qty BETWEEN 1 AND 10, order_qty::VARCHAR, 'other')
    FROM order_details
    UNION ALL
    SELECT 'discount', CASE unit_price_discount WHEN 0 THEN '0.00'
           WHEN 0.1 THEN '0.10' ELSE 'other' END
    FROM order_details
), counted AS (
    SELECT b.measure_name, b.bucket_name, share, count(c.bucket_name) AS observed
    FROM buckets b
    LEFT JOIN cases c ON c.measure_name = b.measure_name AND c.bucket_name = b.bucket_name
    GROUP BY ALL
), compared AS (
    SELECT *, share * sum(observed) FILTER (share IS NOT NULL) OVER (PARTITION BY measure_name)
        AS expected
    FROM counted
), scored AS (
    SELECT *, (observed - expected) / nullif(sqrt(expected * (1 - share)), 0) AS z FROM compared
)
SELECT measure_name, bucket_name, observed, expected, if(abs(z) <= 1e-9, 0, z) AS z_score
FROM scored
