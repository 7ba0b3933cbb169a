SELECT DISTINCT change_id, changed_at::DATE AS change_day, op, job_seq, changed_at, captured_at,
       sales_order_id, status
FROM order_header_feed
