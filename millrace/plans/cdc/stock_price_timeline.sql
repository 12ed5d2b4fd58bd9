-- The periods that a stock version and a price version of the same product share.
WITH stock AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY store_id, product_id ORDER BY updated_at) AS ended_at
    FROM (
        SELECT * FROM stock_raw
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_id, product_id, updated_at ORDER BY load_no, change_id) = 1
    )
),
prices AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS ended_at
    FROM (
        SELECT * FROM products_raw
        WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
    )
)
SELECT store_id, product_id,
       greatest(stock.updated_at, prices.updated_at) AS valid_from,
       least(stock.ended_at, prices.ended_at) AS valid_to,
       on_hand, price, (on_hand * price::DECIMAL(28, 2))::DOUBLE AS stock_value
FROM stock JOIN prices USING (product_id)
WHERE stock.op IS DISTINCT FROM 'DELETE' AND prices.op IS DISTINCT FROM 'DELETE'
  AND coalesce(valid_from < valid_to, true)
