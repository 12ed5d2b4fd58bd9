-- A version for each distinct time at which a product changed.
WITH changes AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
)
SELECT * EXCLUDE (updated_at),
       updated_at AS __start_at,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS __end_at,
       __end_at IS NULL AS __is_current
FROM changes
