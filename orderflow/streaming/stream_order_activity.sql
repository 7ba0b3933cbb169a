WITH changes AS (
    SELECT DISTINCT change_id, op, time_bucket(INTERVAL 5 MINUTE, changed_at) AS window_start,
           captured_at > window_start + INTERVAL 65 MINUTE AS late,
           coalesce(status = 5 AND ship_date = changed_at, false) AS ships
    FROM order_header_feed
    WHERE op IN ('insert', 'update_after', 'delete')
)
SELECT window_start,
       count(*) FILTER (NOT late AND op = 'insert') AS created,
       count(*) FILTER (NOT late AND op = 'update_after' AND ships) AS shipped,
       count(*) FILTER (NOT late AND op = 'update_after' AND NOT ships) AS edited,
       count(*) FILTER (NOT late AND op = 'delete') AS cancelled,
       count(*) FILTER (late) AS late_changes
FROM changes
GROUP BY window_start
