WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(trim(email_address, ' ')) AS contact
    FROM customer_profiles WHERE trim(email_address, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM customer_profiles WHERE regexp_matches(phone, '[1-9]')
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customer_profiles
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
