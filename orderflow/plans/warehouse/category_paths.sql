WITH RECURSIVE descent AS (
    SELECT product_category_id, if(parent_product_category_id IS NULL, 'rooted', 'broken') AS state,
           product_category_id AS root_id, 0 AS depth, category_name AS path
    FROM product_categories
    WHERE parent_product_category_id IS NULL
       OR parent_product_category_id NOT IN (SELECT product_category_id FROM product_categories)
    UNION ALL
    SELECT c.product_category_id, state, root_id, depth + 1, path || ' > ' || c.category_name
    FROM descent d JOIN product_categories c ON c.parent_product_category_id = d.product_category_id
)
SELECT product_category_id, coalesce(state, 'loop') AS tree_state,
       if(state = 'rooted', root_id, NULL) AS root_id, if(state = 'rooted', depth, NULL) AS depth,
       if(state = 'rooted', path, NULL) AS category_path
FROM product_categories LEFT JOIN descent USING (product_category_id)
