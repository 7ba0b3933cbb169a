WITH latest AS (
    SELECT * FROM order_header_feed
    WHERE op IN ('insert', 'update_after', 'delete')
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC) = 1
)
SELECT * FROM order_headers ANTI JOIN latest USING (sales_order_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, job_seq, changed_at, captured_at) FROM latest WHERE op <> 'delete'
