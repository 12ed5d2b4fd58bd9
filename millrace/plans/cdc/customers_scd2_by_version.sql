-- The customer changes that arrived in order of version; a delete ends a version and is none itself.
WITH changes AS (
    SELECT * FROM customers_raw
    WHERE customer_id IS NOT NULL AND version_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, version_no ORDER BY load_no, change_id) = 1
),
applied AS (
    SELECT * FROM changes
    WINDOW earlier_loads AS (
        PARTITION BY customer_id ORDER BY load_no GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(version_no > max(version_no) OVER earlier_loads, true)
),
versions AS (
    SELECT *,
           version_no AS __start_at,
           lead(version_no) OVER (PARTITION BY customer_id ORDER BY version_no) AS __end_at,
           __end_at IS NULL AS __is_current
    FROM applied
)
SELECT customer_id, full_name, email, phone, segment, __start_at, __end_at, __is_current
FROM versions
WHERE op IS DISTINCT FROM 'DELETE'
