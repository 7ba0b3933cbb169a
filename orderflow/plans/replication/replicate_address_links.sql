WITH messages AS (
    SELECT change_id, if(json_valid(payload), payload, 'null') AS doc FROM address_messages
), fields AS (
    SELECT change_id, doc ->> 'table' AS table_name, doc ->> 'op' AS op,
           if(json_type(doc, '$.row.address_id') LIKE '%BIGINT',
              try_cast(doc ->> '$.row.address_id' AS BIGINT), NULL) AS address_id,
           if(json_type(doc, '$.row.customer_id') LIKE '%BIGINT',
              try_cast(doc ->> '$.row.customer_id' AS BIGINT), NULL) AS customer_id,
           if(json_type(doc, '$.row.address_line1') = 'VARCHAR', doc ->> '$.row.address_line1',
               NULL)
               AS address_line1,
           if(json_type(doc, '$.row.city') = 'VARCHAR', doc ->> '$.row.city', NULL) AS city,
           if(json_type(doc, '$.row.postal_code') = 'VARCHAR', doc ->> '$.row.postal_code', NULL)
               AS postal_code,
           if(json_type(doc, '$.row.address_type') = 'VARCHAR', doc ->> '$.row.address_type', NULL)
               AS address_type
    FROM messages
), deciding AS (
    SELECT * FROM fields WHERE op IN ('insert', 'update_after', 'delete') AND address_id IS NOT NULL
), places AS (
    SELECT * FROM (
        SELECT * FROM addresses
        UNION ALL BY NAME SELECT * FROM deciding WHERE table_name = 'addresses'
    )
    QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op IS DISTINCT FROM 'delete'
), links AS (
    SELECT * FROM (
        SELECT * FROM customer_addresses
        UNION ALL BY NAME
        SELECT * FROM deciding WHERE table_name = 'customer_addresses' AND customer_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, address_id ORDER BY change_id DESC NULLS LAST
    ) = 1 AND op IS DISTINCT FROM 'delete'
)
SELECT l.customer_id, address_id, l.address_type, p.address_line1, p.city, p.postal_code
FROM links l LEFT JOIN places p USING (address_id)
