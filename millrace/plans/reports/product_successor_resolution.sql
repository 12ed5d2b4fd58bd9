-- Chains walked backwards from their ends; a product that no walk reaches is in or before a loop.
WITH RECURSIVE products AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, load_no, change_id) = 1
),
walked(product_id, outcome, final_product_id, hops) AS (
    SELECT product_id, IF(replaced_by IS NULL, 'resolved', 'unknown'), coalesce(replaced_by, product_id),
           (replaced_by IS NOT NULL)::BIGINT
    FROM products
    WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT product_id FROM products)
    UNION ALL
    SELECT products.product_id, outcome, final_product_id, hops + 1
    FROM walked JOIN products ON products.replaced_by = walked.product_id
)
SELECT product_id, coalesce(outcome, 'loop') AS outcome, final_product_id, hops
FROM products LEFT JOIN walked USING (product_id)
