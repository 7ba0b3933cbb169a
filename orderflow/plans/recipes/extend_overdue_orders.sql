SELECT * REPLACE (revision_number + 1 AS revision_number, TIMESTAMP '2025-01-13' AS due_date,
                  TIMESTAMP '2025-01-01' AS modified_date)
FROM order_headers h
WHERE status = 1 AND h.due_date < TIMESTAMP '2025-01-01'
