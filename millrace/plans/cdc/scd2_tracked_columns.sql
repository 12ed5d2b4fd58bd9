-- A version for each run of changes with the same status and price.
WITH changes AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at)
              - row_number() OVER (PARTITION BY product_id, status, price ORDER BY updated_at) AS island
    FROM changes
),
versions AS (
    SELECT product_id, status, price, min(updated_at) AS __start_at, count(*) AS change_count
    FROM islands
    GROUP BY product_id, status, price, island
)
SELECT product_id, status, price, __start_at,
       lead(__start_at) OVER (PARTITION BY product_id ORDER BY __start_at) AS __end_at,
       __end_at IS NULL AS __is_current,
       change_count
FROM versions
