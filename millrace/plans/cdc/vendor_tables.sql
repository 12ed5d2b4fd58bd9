-- Every delivered vendor change, each vendor's newest one, and a version for each that arrived in order.
WITH changes AS (
    SELECT * FROM vendors_raw
    WHERE vendor_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id, updated_at ORDER BY load_no, change_id) = 1
),
applied AS (
    SELECT * FROM changes
    WINDOW earlier_loads AS (
        PARTITION BY vendor_id ORDER BY load_no GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(updated_at > max(updated_at) OVER earlier_loads, true)
)
SELECT 'vendors_log' AS table_name, * EXCLUDE (updated_at) FROM vendors_raw
UNION ALL BY NAME
SELECT 'vendors_scd1' AS table_name, * EXCLUDE (updated_at) FROM applied
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY vendor_id)
UNION ALL BY NAME
SELECT 'vendors_scd2' AS table_name, * EXCLUDE (updated_at), updated_at AS __start_at,
       lead(updated_at) OVER (PARTITION BY vendor_id ORDER BY updated_at) AS __end_at, __end_at IS NULL AS __is_current
FROM applied
