WITH deliveries AS (
    SELECT 'customer_feed' AS feed_name, customer_id AS id, change_id, changed_at, captured_at
    FROM customer_feed
    UNION ALL
    SELECT 'order_header_feed', sales_order_id, change_id, changed_at, captured_at
    FROM order_header_feed
    UNION ALL
    SELECT 'order_detail_feed', sales_order_detail_id, change_id, changed_at, captured_at
    FROM order_detail_feed
), changes AS (
    SELECT *, count(*) AS copies, (epoch_us(captured_at) - epoch_us(changed_at)) // 1000 AS lag_ms
    FROM deliveries GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM changes later
        WHERE later.feed_name = c.feed_name AND later.id = c.id
          AND later.change_id > c.change_id AND later.captured_at < c.captured_at
    ) AS overtaken
    FROM changes c
)
SELECT feed_name, changed_at::DATE AS change_day, sum(copies)::BIGINT AS deliveries,
       count(*) AS changes, count(*) FILTER (lag_ms > 300000) AS late_changes,
       count(*) FILTER (overtaken) AS overtaken_changes,
       list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(99 * count(*) + 99) // 100] AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM judged
GROUP BY 1, 2
