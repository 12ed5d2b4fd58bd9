-- Each sales row with its product's newest change among the loads up to its own.
WITH loads AS (SELECT DISTINCT load_no FROM sales_raw),
states AS (
    SELECT loads.load_no AS after_load, p.*
    FROM loads JOIN products_raw p ON p.load_no <= loads.load_no
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_load, product_id ORDER BY updated_at DESC, p.load_no, change_id) = 1
)
SELECT s.sale_id, s.load_no, s.product_id, s.revenue, p.product_id IS NOT NULL AS product_found, category, status, price
FROM sales_raw s
LEFT JOIN (SELECT * FROM states WHERE op IS DISTINCT FROM 'DELETE') p
    ON p.after_load = s.load_no AND p.product_id = s.product_id
