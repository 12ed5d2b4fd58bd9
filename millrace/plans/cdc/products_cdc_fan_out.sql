-- Each product's current state beside a summary of its history.
WITH products AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, load_no, change_id) = 1
),
changes AS (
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
),
summary AS (
    SELECT product_id, arg_max(change_id, updated_at) AS scd2_change_id, max(updated_at) AS current_since,
           count(*) AS version_count, min(updated_at) AS first_start_at
    FROM versions
    GROUP BY product_id
)
SELECT product_id, change_id AS scd1_change_id, status, price, scd2_change_id, current_since, version_count,
       first_start_at
FROM products JOIN summary USING (product_id)
