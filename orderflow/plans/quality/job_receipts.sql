WITH changes AS (
    SELECT 'customer_profiles' AS table_name, customer_id AS id, op, job_seq, changed_at
    FROM customer_feed
    UNION ALL SELECT 'order_headers', sales_order_id, op, job_seq, changed_at FROM order_header_feed
    UNION ALL
    SELECT 'order_details', sales_order_detail_id, op, job_seq, changed_at FROM order_detail_feed
)
SELECT table_name, job_seq,
       count(DISTINCT id) FILTER (op = 'insert') AS inserted,
       count(DISTINCT id) FILTER (op = 'update_after') AS updated,
       count(DISTINCT id) FILTER (op = 'delete') AS deleted,
       count(DISTINCT id) AS rows_affected,
       max(changed_at) AS executed_at
FROM changes
WHERE op IN ('insert', 'update_after', 'delete')
GROUP BY ALL
