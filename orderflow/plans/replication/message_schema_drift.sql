WITH messages AS (
    SELECT DISTINCT change_id, captured_at, if(json_valid(payload), payload, 'null') AS doc
    FROM address_messages
), fields AS (
    SELECT doc ->> 'table' AS table_name, captured_at, f.key AS field_name, f.type
    FROM messages, json_each(doc, '$.row') f
    WHERE (doc ->> 'table') IN ('addresses', 'customer_addresses')
      AND json_type(doc, '$.row') = 'OBJECT'
)
SELECT table_name, field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       if(table_name = 'addresses',
          field_name IN ('address_id', 'address_line1', 'city', 'state_province', 'country_region',
                         'postal_code', 'modified_date'),
          field_name IN ('customer_id', 'address_id', 'address_type', 'modified_date'))
              AS is_declared
FROM fields
GROUP BY ALL
