WITH events AS (
    SELECT customer_id, NULL::BIGINT AS change_id, false AS gone, modified_date AS happened,
           last_name, company_name, sales_person, email_address, phone
    FROM customer_profiles
    UNION
    SELECT customer_id, change_id, op = 'delete', changed_at,
           last_name, company_name, sales_person, email_address, phone
    FROM customer_feed WHERE op IN ('insert', 'update_after', 'delete')
), turns AS (
    SELECT * FROM events
    WINDOW log AS (PARTITION BY customer_id ORDER BY change_id NULLS FIRST)
    QUALIFY gone OR lag(gone, 1, true) OVER log
        OR [last_name, company_name, sales_person, email_address, phone] IS DISTINCT FROM
           lag([last_name, company_name, sales_person, email_address, phone]) OVER log
), spans AS (
    SELECT *, lead(happened) OVER (PARTITION BY customer_id ORDER BY change_id NULLS FIRST)
           AS valid_to
    FROM turns
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY change_id NULLS FIRST)::INT
           AS version_no,
       last_name, company_name, sales_person, email_address, phone,
       happened AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans
WHERE NOT gone
