-- What a first run over all files reads and leaves in the three tables.
WITH stores AS (SELECT count(*) AS sales, sum(revenue) * 1.05 AS total_revenue FROM sales_raw GROUP BY store_id),
products AS (
    SELECT price FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, load_no, change_id) = 1
)
SELECT 1 AS run_no, 'sales_log' AS table_name, count(*) AS new_rows, count(*) AS table_rows,
       coalesce(sum(revenue), 0)::DOUBLE AS amount_sum
FROM sales_raw
UNION ALL
SELECT 1, 'store_totals', coalesce(sum(sales), 0)::BIGINT, count(*), coalesce(sum(total_revenue), 0)::DOUBLE FROM stores
UNION ALL
SELECT 1, 'products_scd1', (SELECT count(*) FROM products_raw), count(*), coalesce(sum(price), 0)::DOUBLE FROM products
