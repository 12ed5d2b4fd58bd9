-- Current positive stock at current prices, per store.
WITH stock AS (
    SELECT * FROM stock_raw
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY updated_at DESC, load_no, change_id) = 1
),
products AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, load_no, change_id) = 1
)
SELECT store_id, store_name, count(*) AS products, sum(on_hand)::BIGINT AS units,
       count(*) FILTER (price IS NULL) AS unpriced_products,
       coalesce(sum(on_hand * price::DECIMAL(38, 2)), 0)::DOUBLE AS stock_value
FROM stock
LEFT JOIN (SELECT product_id, price FROM products WHERE op IS DISTINCT FROM 'DELETE') USING (product_id)
LEFT JOIN stores USING (store_id)
WHERE op IS DISTINCT FROM 'DELETE' AND on_hand > 0
GROUP BY store_id, store_name
