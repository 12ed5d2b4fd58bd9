-- A version for each run of applied changes with the same status and price, in the form of the run's last change.
WITH changes AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
),
applied AS (
    SELECT * FROM changes
    WINDOW earlier_loads AS (
        PARTITION BY product_id ORDER BY load_no GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(updated_at > max(updated_at) OVER earlier_loads, true)
),
compared AS (
    SELECT *, row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
              OR price IS DISTINCT FROM lag(price) OVER in_time AS opens
    FROM applied
    WINDOW in_time AS (PARTITION BY product_id ORDER BY updated_at)
)
SELECT product_id, change_id, product_name, category, status, price,
       max(IF(opens, updated_at, NULL)) OVER in_time AS __start_at,
       lead(updated_at) OVER in_time AS __end_at,
       __end_at IS NULL AS __is_current
FROM compared
WINDOW in_time AS (PARTITION BY product_id ORDER BY updated_at)
QUALIFY lead(opens, 1, true) OVER in_time
