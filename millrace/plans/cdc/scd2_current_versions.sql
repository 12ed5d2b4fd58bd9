-- The open version of each product, which is its newest change.
SELECT * EXCLUDE (updated_at), updated_at AS __start_at
FROM products_raw
WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, load_no, change_id) = 1
