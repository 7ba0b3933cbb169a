WITH stored AS (
    SELECT 'customer_profiles' AS table_name, [customer_id] AS id, to_json(t) AS image
    FROM customer_profiles t
    UNION ALL SELECT 'addresses', [address_id], to_json(t) FROM addresses t
    UNION ALL
    SELECT 'customer_addresses', [customer_id, address_id], to_json(t) FROM customer_addresses t
    UNION ALL SELECT 'order_headers', [sales_order_id], to_json(t) FROM order_headers t
    UNION ALL SELECT 'order_details', [sales_order_detail_id], to_json(t) FROM order_details t
), fed AS (
    SELECT 'customer_profiles' AS table_name, [customer_id] AS id, change_id, op,
           to_json(f) AS whole
    FROM customer_feed f
    UNION ALL
    SELECT 'order_headers', [sales_order_id], change_id, op, to_json(f) FROM order_header_feed f
    UNION ALL
    SELECT 'order_details', [sales_order_detail_id], change_id, op, to_json(f)
    FROM order_detail_feed f
), latest AS (
    SELECT table_name, id, op, regexp_replace(whole, '^.*?"captured_at":"[^"]*",', '{') AS new_image
    FROM fed
    WHERE op IN ('insert', 'update_after', 'delete')
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC) = 1
), compared AS (
    SELECT table_name, image::VARCHAR AS old_row,
           CASE WHEN op IS NULL THEN image::VARCHAR
               WHEN op <> 'delete' THEN new_image END AS new_row
    FROM stored FULL JOIN latest USING (table_name, id)
)
SELECT table_name,
       count(old_row) AS rows_before,
       count(new_row) FILTER (old_row IS NULL) AS added,
       count(*) FILTER (old_row <> new_row) AS changed,
       count(old_row) FILTER (new_row IS NULL) AS removed,
       count(new_row) AS rows_after
FROM unnest(['customer_profiles', 'addresses', 'customer_addresses', 'order_headers',
             'order_details']) names(table_name)
LEFT JOIN compared USING (table_name)
GROUP BY ALL
