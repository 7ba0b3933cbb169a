WITH cells AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       if(column_type = 'VARCHAR', coalesce(sum(n) FILTER (value = ''), 0), NULL)::BIGINT
           AS empty_count,
       if(column_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length
FROM (DESCRIBE order_headers) LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
