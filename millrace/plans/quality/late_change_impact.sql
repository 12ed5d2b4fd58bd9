-- The versions that arrived in a later load than some newer version of their product.
WITH changes AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
),
versions AS (
    SELECT *,
           load_no > min(load_no) OVER newest_first AS is_missed,
           epoch_us(lag(updated_at) OVER newest_first) - epoch_us(updated_at) AS micros
    FROM changes
    WINDOW newest_first AS (PARTITION BY product_id ORDER BY updated_at DESC)
)
SELECT product_id,
       count(*) AS versions,
       count(*) FILTER (is_missed) AS missed_versions,
       min(updated_at) FILTER (is_missed) AS wrong_since,
       sum(micros) FILTER (is_missed) / 1e6 AS misreported_seconds
FROM versions
GROUP BY product_id
HAVING bool_or(is_missed)
