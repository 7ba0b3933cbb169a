WITH events AS (
    SELECT DISTINCT change_id, customer_id, changed_at, op = 'delete' AS gone,
           lower(rtrim(sales_person, ' ')) AS person
    FROM customer_feed WHERE op IN ('insert', 'update_after', 'delete')
), turns AS (
    SELECT * FROM events
    WINDOW log AS (PARTITION BY customer_id ORDER BY change_id)
    QUALIFY gone OR lag(gone, 1, true) OVER log OR person IS DISTINCT FROM lag(person) OVER log
)
SELECT change_id AS first_change_id, customer_id, person AS sales_person, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY change_id) AS valid_to
FROM turns
QUALIFY NOT gone
