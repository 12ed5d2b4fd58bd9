-- The outcome and the row count of each core table.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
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
gate AS (
    SELECT count(*) FILTER (product_id IS NULL OR updated_at IS NULL) = 0 AS all_pass, count(*) AS total
    FROM products_raw
)
SELECT unnest(['src_sales', 'enr_sales', 'enr_sales_stream', 'table_default']) AS dataset, 'published' AS outcome,
       (SELECT count(*) FROM sales_raw) AS row_count
UNION ALL
SELECT unnest(['cur_sales', 'cur_sales_stream']), 'published', (SELECT count(*) FROM (SELECT DISTINCT date FROM dated))
UNION ALL SELECT 'total_sales', 'published', (SELECT count(*) FROM sales_north) + (SELECT count(*) FROM sales_south)
UNION ALL SELECT 'products_scd1', 'published', count(DISTINCT product_id) FROM changes
UNION ALL SELECT 'products_scd2', 'published', count(*) FROM versions
UNION ALL SELECT 'products_table', IF(all_pass, 'published', 'failed'), IF(all_pass, total, 0) FROM gate
