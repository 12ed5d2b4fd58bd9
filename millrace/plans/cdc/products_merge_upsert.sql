-- The newest change of each product within the last load that has it.
SELECT * FROM products_raw
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_no DESC, updated_at DESC NULLS LAST, change_id) = 1
