-- The size and the amounts of four streaming tables before and after the newest load of each source.
WITH regional AS (
    SELECT revenue, 1 + (load_no = max(load_no) OVER ())::INT AS since FROM sales_north
    UNION ALL
    SELECT revenue, 1 + (load_no = max(load_no) OVER ())::INT FROM sales_south
),
sales AS (
    SELECT revenue, 1 + (load_no = max(load_no) OVER ())::INT AS since,
           CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
                THEN try_strptime(date, '%m-%d-%Y')::DATE END AS day
    FROM sales_raw
),
changes AS (
    SELECT *, 1 + (load_no = max(load_no) OVER ())::INT AS since FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
),
applied AS (
    SELECT * FROM changes
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    WINDOW earlier_loads AS (
        PARTITION BY product_id ORDER BY load_no GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(updated_at > max(updated_at) OVER earlier_loads, true)
),
runs AS (SELECT unnest([1, 2]) AS run_no),
stored AS (
    SELECT run_no, 'total_sales' AS table_name, revenue::DECIMAL(38, 4) AS amount
    FROM runs JOIN regional ON since <= run_no
    UNION ALL
    SELECT run_no, 'cur_sales_stream', sum(revenue) * 1.05 FROM runs JOIN sales ON since <= run_no GROUP BY run_no, day
    UNION ALL
    SELECT run_no, 'products_scd1', arg_max_null(price, updated_at) FROM runs JOIN applied ON since <= run_no
    GROUP BY run_no, product_id
    UNION ALL
    SELECT run_no, 'products_scd2', price FROM runs JOIN applied ON since <= run_no
)
SELECT run_no, table_name, count(stored.run_no) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS amount_sum
FROM (
    SELECT run_no, unnest(['total_sales', 'cur_sales_stream', 'products_scd1', 'products_scd2']) AS table_name FROM runs
)
LEFT JOIN stored USING (run_no, table_name)
GROUP BY run_no, table_name
