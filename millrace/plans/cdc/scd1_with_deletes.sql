-- The newest change of each product, unless it is a delete.
WITH products AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, load_no, change_id) = 1
)
SELECT product_id, change_id, product_name, category, status, price, replaced_by
FROM products
WHERE op IS DISTINCT FROM 'DELETE'
