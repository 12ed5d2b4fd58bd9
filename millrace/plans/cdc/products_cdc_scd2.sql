-- A version for each change that is newer than all of its product's in earlier loads.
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
versions AS (
    SELECT *,
           updated_at AS __start_at,
           lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS __end_at,
           __end_at IS NULL AS __is_current
    FROM applied
)
SELECT * EXCLUDE (updated_at) FROM versions
