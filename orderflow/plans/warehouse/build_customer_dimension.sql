WITH homes AS (
    SELECT customer_id, address_id, city, postal_code,
           count(*) OVER (PARTITION BY customer_id) AS address_count
    FROM customer_addresses l JOIN addresses USING (address_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY lower(rtrim(address_type, ' ')) = 'main office' DESC, l.modified_date DESC,
            address_id
    ) = 1
), placed AS (
    SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM order_headers GROUP BY ALL
)
SELECT customer_id, nullif(lower(trim(email_address, ' ')), '') AS email,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
       coalesce(address_count, 0) AS address_count, address_id AS main_address_id, city,
       postal_code,
       coalesce(order_count, 0) AS order_count, first_order_date, last_order_date
FROM customer_profiles LEFT JOIN homes USING (customer_id) LEFT JOIN placed USING (customer_id)
