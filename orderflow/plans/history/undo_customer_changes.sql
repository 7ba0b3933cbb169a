WITH taken AS (
    SELECT DISTINCT * FROM customer_feed
    WHERE changed_at > TIMESTAMP '2025-01-20'
      AND op IN ('insert', 'update_before', 'update_after', 'delete')
), customers AS (
    SELECT customer_id, min(change_id) AS first_change_id,
           CASE arg_min(op, change_id) WHEN 'insert' THEN 'remove'
                WHEN 'update_after' THEN 'unknown' ELSE 'restore' END AS repair,
           count(*) FILTER (op <> 'update_before') AS changes_undone
    FROM taken GROUP BY customer_id
)
SELECT c.customer_id, first_change_id, repair, last_name, sales_person, email_address, phone,
       modified_date, changes_undone
FROM customers c LEFT JOIN taken t ON t.change_id = first_change_id AND repair = 'restore'
