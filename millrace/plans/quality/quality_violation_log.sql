-- Passed and failed rows per dataset, load and rule.
WITH sales AS (SELECT 'sales_raw' AS dataset, revenue > 0 AS kept, * FROM sales_raw),
products AS (
    SELECT 'products_raw' AS dataset, product_id IS NOT NULL AND updated_at IS NOT NULL AS kept, * FROM products_raw
),
judged(dataset, load_no, kept, rule_name, policy, holds) AS (
    SELECT dataset, load_no, kept, 'valid_id', 'warn', product_id IS NOT NULL FROM sales
    UNION ALL SELECT dataset, load_no, kept, 'positive_quantity', 'warn', quantity > 0 FROM sales
    UNION ALL SELECT dataset, load_no, kept, 'positive_revenue', 'drop', revenue > 0 FROM sales
    UNION ALL SELECT dataset, load_no, kept, 'valid_product_id', 'drop', product_id IS NOT NULL FROM products
    UNION ALL SELECT dataset, load_no, kept, 'valid_timestamp', 'drop', updated_at IS NOT NULL FROM products
    UNION ALL SELECT dataset, load_no, kept, 'positive_price', 'warn', price > 0 FROM products
)
SELECT dataset, load_no, rule_name, policy,
       count(*) FILTER (holds) AS passed, count(*) FILTER (holds IS NOT TRUE) AS failed,
       count(*) FILTER (kept) AS written_rows
FROM judged
GROUP BY dataset, load_no, rule_name, policy
