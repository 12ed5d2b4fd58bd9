-- Marked-up revenue by division, newest category and newest segment.
WITH products AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, load_no, change_id) = 1
),
customers AS (
    SELECT * FROM customers_raw
    WHERE customer_id IS NOT NULL AND version_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY version_no DESC, load_no, change_id) = 1
)
SELECT division, category, segment, count(*) AS sale_rows, (sum(revenue) * 1.05)::DOUBLE AS total_revenue
FROM sales_raw
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
GROUP BY division, category, segment
