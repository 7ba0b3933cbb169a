WITH deciding AS (
    SELECT DISTINCT * FROM order_header_feed WHERE op IN ('insert', 'update_after', 'delete')
), states AS (
    SELECT change_id, job_seq, changed_at, sales_order_id, if(op = 'delete', NULL, struct_pack(
        *COLUMNS(* EXCLUDE (change_id, op, job_seq, changed_at, captured_at))
    )) AS new_row
    FROM deciding
), steps AS (
    SELECT states.*, if(row_number() OVER so_far = 1, h, lag(new_row) OVER so_far) AS old_row
    FROM states LEFT JOIN (SELECT sales_order_id, h FROM order_headers h) USING (sales_order_id)
    WINDOW so_far AS (PARTITION BY sales_order_id ORDER BY change_id)
    QUALIFY old_row IS DISTINCT FROM new_row
)
SELECT change_id AS source_change_id, if(new_row IS NULL, 'delete', 'update_before') AS op,
       job_seq, changed_at, old_row.*
FROM steps WHERE old_row IS NOT NULL
UNION ALL
SELECT change_id, if(old_row IS NULL, 'insert', 'update_after'), job_seq, changed_at, new_row.*
FROM steps WHERE new_row IS NOT NULL
