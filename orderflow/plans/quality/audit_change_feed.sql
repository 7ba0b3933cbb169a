WITH events AS (
    SELECT change_id, op, job_seq, sales_order_id,
           to_json(struct_pack(revision_number, order_date, due_date, ship_date, status,
               online_order_flag, purchase_order_number, account_number, customer_id,
               ship_to_address_id, bill_to_address_id, ship_method, credit_card_approval_code,
               sub_total, tax_amt, freight, order_comment, modified_date))::VARCHAR AS image
    FROM (SELECT DISTINCT * FROM order_header_feed
          UNION ALL BY NAME SELECT *, 'insert' AS op FROM order_headers)
), context AS (
    SELECT *,
           nullif(lag(CASE WHEN op = 'delete' THEN 'absent'
                           WHEN op IN ('insert', 'update_after')
                               THEN image END IGNORE NULLS) OVER log,
                  'absent') AS prior_image,
           lag(op || job_seq) OVER log AS step_before,
           lead(op || job_seq) OVER log AS step_after
    FROM events
    WINDOW log AS (PARTITION BY sales_order_id ORDER BY change_id NULLS FIRST)
)
SELECT * FROM (
    SELECT change_id, unnest([
        if(op = 'insert' AND prior_image IS NOT NULL, 'insert_of_existing', NULL),
        if(op IN ('update_before', 'update_after', 'delete') AND prior_image IS NULL,
           'change_of_missing', NULL),
        if(op IN ('update_before', 'delete') AND prior_image <> image, 'stale_image', NULL),
        if(op = 'update_before' AND step_after IS DISTINCT FROM 'update_after' || job_seq,
           'unpaired_before', NULL),
        if(op = 'update_after' AND step_before IS DISTINCT FROM 'update_before' || job_seq,
           'unpaired_after', NULL)
    ]) AS finding, sales_order_id, op
    FROM context WHERE change_id IS NOT NULL
)
WHERE finding IS NOT NULL
