-- The full history, with the load in which each version took its final form.
WITH changes AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
)
SELECT product_id, change_id, status, price,
       updated_at AS __start_at,
       lead(updated_at) OVER in_time AS __end_at,
       __end_at IS NULL AS __is_current,
       greatest(load_no, lead(load_no) OVER in_time) AS settled_load
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY updated_at)
