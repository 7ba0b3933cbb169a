WITH timed AS (
    SELECT *, if(status = 5 AND ship_date >= order_date,
                 (epoch_us(ship_date) - epoch_us(order_date)) // 60000000, NULL) AS took
    FROM order_headers
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       lower(rtrim(ship_method, ' ')) AS ship_method,
       count(*) AS order_count, count(took) AS shipped_orders,
       count(*) FILTER (status = 5 AND took IS NULL) AS bad_ship_dates,
       count(took) FILTER (ship_date > due_date) AS late_orders,
       count(*) FILTER (status = 1 AND due_date < TIMESTAMP '2025-01-01') AS overdue_pending,
       list(took ORDER BY took NULLS LAST)[(count(took) + 1) // 2] AS median_minutes,
       list(took ORDER BY took NULLS LAST)[(9 * count(took) + 9) // 10] AS p90_minutes
FROM timed
GROUP BY 1, 2
