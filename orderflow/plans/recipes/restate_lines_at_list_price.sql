SELECT d.* REPLACE (coalesce(list_price, unit_price) AS unit_price,
                    if(list_price IS NULL, modified_date, TIMESTAMP '2025-01-01') AS modified_date)
FROM order_details d LEFT JOIN products p ON p.product_id = d.product_id AND list_price > 0
