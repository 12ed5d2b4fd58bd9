-- The products present at the start of each month, per category.
WITH states AS (
    SELECT instant, p.*
    FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-05-01', INTERVAL 1 MONTH) AS months(instant)
    JOIN products_raw p ON updated_at <= instant
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instant, product_id ORDER BY updated_at DESC, load_no, change_id) = 1
)
SELECT instant::DATE AS snapshot_date, category,
       count(*) AS products, count(*) FILTER (status = 'active') AS active_products, avg(price)::DOUBLE AS average_price
FROM states
WHERE op IS DISTINCT FROM 'DELETE'
GROUP BY instant, category
