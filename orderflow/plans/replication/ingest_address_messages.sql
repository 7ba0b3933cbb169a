WITH messages AS (
    SELECT DISTINCT change_id, if(json_valid(payload), payload, 'null') AS doc FROM address_messages
), fields AS (
    SELECT change_id, doc, doc ->> 'table' AS table_name, doc ->> 'op' AS op,
           if(json_type(doc, '$.row.address_id') LIKE '%BIGINT',
              try_cast(doc ->> '$.row.address_id' AS BIGINT), NULL) AS address_id,
           if(json_type(doc, '$.row.customer_id') LIKE '%BIGINT',
              try_cast(doc ->> '$.row.customer_id' AS BIGINT), NULL) AS customer_id
    FROM messages
), judged AS (
    SELECT change_id, CASE
        WHEN json_type(doc) <> 'OBJECT' THEN 'unreadable'
        WHEN coalesce(table_name, '') NOT IN ('addresses', 'customer_addresses')
            THEN 'unknown_table'
        WHEN coalesce(op, '') NOT IN ('insert', 'update_before', 'update_after', 'delete')
            THEN 'unknown_op'
        WHEN address_id IS NULL OR (table_name <> 'addresses' AND customer_id IS NULL)
            THEN 'bad_key'
        ELSE 'ok' END AS verdict
    FROM fields
)
SELECT j.change_id, verdict, table_name, op,
       try_cast(doc ->> 'changed_at' AS TIMESTAMP) AS changed_at, address_id, customer_id,
       if(json_type(doc, '$.row.address_line1') = 'VARCHAR', doc ->> '$.row.address_line1', NULL)
           AS address_line1,
       if(json_type(doc, '$.row.city') = 'VARCHAR', doc ->> '$.row.city', NULL) AS city,
       if(json_type(doc, '$.row.postal_code') = 'VARCHAR', doc ->> '$.row.postal_code', NULL)
           AS postal_code,
       if(json_type(doc, '$.row.address_type') = 'VARCHAR', doc ->> '$.row.address_type', NULL)
           AS address_type
FROM judged j LEFT JOIN fields f ON f.change_id = j.change_id AND verdict = 'ok'
