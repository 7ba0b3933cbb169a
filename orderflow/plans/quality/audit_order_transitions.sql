WITH changes AS (
    SELECT *, lag(change_id) OVER (PARTITION BY sales_order_id ORDER BY change_id) AS earlier_id
    FROM (SELECT DISTINCT * FROM order_header_feed)
)
SELECT * FROM (
    SELECT a.change_id, unnest([
        if(a.op = 'insert' AND a.status <> 1, 'created_not_pending', NULL),
        if(a.op = 'delete' AND a.status <> 1, 'cancelled_not_pending', NULL),
        if(b.status = 5 AND a.status <> 5, 'shipment_undone', NULL),
        if(b.status <> 5 AND a.status = 5 AND a.ship_date IS NULL, 'shipped_without_date', NULL),
        if(b.status <> 5 AND a.status = 5 AND a.revision_number <> b.revision_number + 1,
           'shipped_without_revision', NULL),
        if(a.modified_date <= b.modified_date, 'update_not_stamped', NULL)
    ]) AS finding, a.sales_order_id, a.status
    FROM changes a
    LEFT JOIN changes b ON b.change_id = a.earlier_id AND b.job_seq = a.job_seq
          AND b.op = 'update_before' AND a.op = 'update_after'
)
WHERE finding IS NOT NULL
