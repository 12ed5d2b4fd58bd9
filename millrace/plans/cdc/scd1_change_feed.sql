-- The differences between each product's states after consecutive loads.
WITH loads AS (SELECT DISTINCT load_no FROM products_raw),
states AS (
    SELECT loads.load_no AS after_load, p.*
    FROM loads JOIN products_raw p ON p.load_no <= loads.load_no
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_load, product_id ORDER BY updated_at DESC, p.load_no, change_id) = 1
),
offers AS (
    SELECT after_load AS load_no, product_id, op IS DISTINCT FROM 'DELETE' AS present,
           IF(present, status, NULL) AS new_status, IF(present, price, NULL) AS new_price
    FROM states
),
steps AS (
    SELECT *, lag(present, 1, false) OVER by_load AS was_present,
           lag(new_status) OVER by_load AS old_status, lag(new_price) OVER by_load AS old_price
    FROM offers
    WINDOW by_load AS (PARTITION BY product_id ORDER BY load_no)
)
SELECT load_no, product_id,
       CASE WHEN NOT was_present THEN 'insert' WHEN NOT present THEN 'delete' ELSE 'update' END AS change_type,
       old_status, old_price, new_status, new_price
FROM steps
WHERE present <> was_present OR old_status IS DISTINCT FROM new_status OR old_price IS DISTINCT FROM new_price
