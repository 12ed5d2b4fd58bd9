-- Each load's rows, judged against the newest time that their source had reached in earlier loads.
WITH timed(dataset, load_no, happened_at) AS (
    SELECT 'sales_raw', load_no, sold_at FROM sales_raw
    UNION ALL SELECT 'sale_corrections', load_no, corrected_at FROM sale_corrections
    UNION ALL SELECT 'products_raw', load_no, updated_at FROM products_raw
    UNION ALL SELECT 'stock_raw', load_no, updated_at FROM stock_raw
    UNION ALL SELECT 'sensor_readings', load_no, read_at FROM sensor_readings
),
marked AS (
    SELECT *, max(happened_at) OVER earlier_loads AS mark
    FROM timed
    WINDOW earlier_loads AS (
        PARTITION BY dataset ORDER BY load_no GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT dataset, load_no,
       count(*) AS row_count,
       count(*) FILTER (happened_at IS NULL) AS untimed_rows,
       count(*) FILTER (happened_at < mark) AS late_rows,
       count(*) FILTER (happened_at + INTERVAL 1 DAY < mark) AS over_1_day,
       count(*) FILTER (happened_at + INTERVAL 7 DAYS < mark) AS over_7_days,
       count(*) FILTER (happened_at + INTERVAL 30 DAYS < mark) AS over_30_days
FROM marked
GROUP BY dataset, load_no
