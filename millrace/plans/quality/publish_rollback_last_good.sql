-- The product records of all loads before the first that breaks a strict rule.
SELECT * FROM products_raw
WHERE coalesce(load_no < (SELECT min(load_no) FROM products_raw WHERE product_id IS NULL OR updated_at IS NULL), true)
