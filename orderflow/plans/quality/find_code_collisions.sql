WITH codes(column_name, code, id, customer_id) AS (
    SELECT 'email_address', email_address, customer_id, customer_id FROM customer_profiles
    UNION ALL
    SELECT unnest(['purchase_order_number', 'account_number', 'credit_card_approval_code']),
           unnest([purchase_order_number, account_number, credit_card_approval_code]),
           sales_order_id, customer_id
    FROM order_headers
)
SELECT column_name, lower(rtrim(code, ' ')) AS code_value, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers, min(id) AS first_id, max(id) AS last_id
FROM codes
WHERE rtrim(code, ' ') <> ''
GROUP BY ALL
HAVING count(*) > 1
