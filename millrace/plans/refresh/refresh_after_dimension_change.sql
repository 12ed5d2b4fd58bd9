-- After each load, all sales so far under the category that their product has by then.
WITH loads AS (SELECT load_no FROM sales_raw UNION SELECT load_no FROM products_raw),
states AS (
    SELECT loads.load_no AS after_load, p.*
    FROM loads JOIN products_raw p ON p.load_no <= loads.load_no
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_load, product_id ORDER BY updated_at DESC, p.load_no, change_id) = 1
)
SELECT loads.load_no, category, count(*) AS sale_rows, (sum(revenue) * 1.05)::DOUBLE AS total_revenue
FROM loads
JOIN sales_raw s ON s.load_no <= loads.load_no
LEFT JOIN states ON states.after_load = loads.load_no AND states.product_id = s.product_id
GROUP BY loads.load_no, category
