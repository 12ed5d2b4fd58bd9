-- Each sales row with the product version that was valid at its till time.
WITH changes AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
),
sales AS (
    SELECT s.*, c.updated_at AS changed_at
    FROM sales_raw s ASOF LEFT JOIN changes c ON s.product_id = c.product_id AND s.sold_at >= c.updated_at
)
SELECT s.sale_id, s.load_no, s.product_id, s.revenue, v.updated_at AS valid_from, v.category, v.price AS list_price,
       (v.price::DECIMAL(38, 2) * s.quantity - s.revenue)::DOUBLE AS discount
FROM sales s
LEFT JOIN (SELECT * FROM changes WHERE op IS DISTINCT FROM 'DELETE') v
    ON s.product_id = v.product_id AND s.changed_at = v.updated_at
