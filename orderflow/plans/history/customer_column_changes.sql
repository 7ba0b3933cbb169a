WITH changes AS (
    SELECT DISTINCT change_id, op, job_seq, customer_id, changed_at,
           [title, first_name, middle_name, last_name, company_name, sales_person, email_address,
            phone] AS fields
    FROM customer_feed
), updates AS (
    SELECT *, lag(fields) OVER log AS old_fields FROM changes
    WINDOW log AS (PARTITION BY customer_id ORDER BY change_id)
    QUALIFY op = 'update_after' AND lag(op) OVER log = 'update_before'
        AND lag(job_seq) OVER log = job_seq
)
SELECT * FROM (
    SELECT change_id,
           unnest(['title', 'first_name', 'middle_name', 'last_name', 'company_name',
                   'sales_person', 'email_address', 'phone']) AS column_name,
           customer_id, changed_at, unnest(old_fields) AS old_value, unnest(fields) AS new_value
    FROM updates
)
WHERE old_value IS DISTINCT FROM new_value
