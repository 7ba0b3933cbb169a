WITH changes(kind, change_id, op, status) AS (
    SELECT 'order', change_id, op, status FROM order_header_feed
    UNION SELECT 'customer', change_id, op, NULL FROM customer_feed
    UNION SELECT 'line', change_id, op, NULL FROM order_detail_feed
    UNION SELECT 'address', change_id, doc ->> 'op', NULL
          FROM (SELECT change_id, if(json_valid(payload), payload, 'null') AS doc
              FROM address_messages)
          WHERE (doc ->> 'table') = 'addresses'
), moves(kind, status, step) AS (
    SELECT kind, status, CASE WHEN op IN ('insert', 'update_after') THEN 1
                              WHEN op IN ('delete', 'update_before') THEN -1 ELSE 0 END
    FROM changes
    UNION ALL SELECT 'order', status, 1 FROM order_headers
    UNION ALL SELECT 'customer', NULL, 1 FROM customer_profiles
    UNION ALL SELECT 'line', NULL, 1 FROM order_details
    UNION ALL SELECT 'address', NULL, 1 FROM addresses
)
SELECT coalesce(sum(step) FILTER (kind = 'customer'), 0)::BIGINT AS total_customers,
       coalesce(sum(step) FILTER (kind = 'address'), 0)::BIGINT AS total_addresses,
       coalesce(sum(step) FILTER (kind = 'order'), 0)::BIGINT AS total_orders,
       coalesce(sum(step) FILTER (status = 1), 0)::BIGINT AS pending_orders,
       coalesce(sum(step) FILTER (status = 5), 0)::BIGINT AS shipped_orders,
       coalesce(sum(step) FILTER (kind = 'line'), 0)::BIGINT AS total_order_lines
FROM moves
