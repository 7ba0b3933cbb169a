SELECT count(*) FILTER (status = 1) AS pending,
       count(*) FILTER (status = 1 AND due_date < TIMESTAMP '2025-01-01') AS overdue,
       count(*) FILTER (status = 5) AS shipped,
       count(*) FILTER (status = 5 AND (ship_date IS NULL OR ship_date < order_date))
           AS wrongly_dated
FROM order_headers
