WITH judged AS (
    SELECT *, status = 1 AND sales_order_id IN (
        SELECT sales_order_id FROM order_header_feed WHERE op = 'update_after' AND status = 5
    ) AS updated
    FROM order_headers
)
SELECT sales_order_id, updated,
       if(updated, 5, status) AS status,
       revision_number + updated::INT AS revision_number,
       if(updated, TIMESTAMP '2025-02-01', ship_date) AS ship_date,
       if(updated, TIMESTAMP '2025-02-01', modified_date) AS modified_date
FROM judged
