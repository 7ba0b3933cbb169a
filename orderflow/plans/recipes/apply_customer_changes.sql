WITH latest AS (
    SELECT * FROM customer_feed
    WHERE op IN ('insert', 'update_after', 'delete')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
)
SELECT * FROM customer_profiles ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, job_seq, changed_at, captured_at) FROM latest WHERE op <> 'delete'
