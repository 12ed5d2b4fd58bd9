-- The newest stock level per store and product, unless it is a delete.
WITH stock AS (
    SELECT * FROM stock_raw
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY updated_at DESC, load_no, change_id) = 1
)
SELECT store_id, product_id, change_id, on_hand, updated_at FROM stock WHERE op IS DISTINCT FROM 'DELETE'
