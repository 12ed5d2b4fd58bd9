-- What each flow appends in each of three runs.
WITH appended AS (
    SELECT IF(load_no < (SELECT max(load_no) FROM sales_north), 1, 2) AS run_no, 'north_sales_flow' AS flow_name,
           revenue
    FROM sales_north
    UNION ALL
    SELECT 2, 'south_sales_flow', revenue FROM sales_south
),
runs(run_no, flow_name) AS (
    VALUES (1, 'north_sales_flow'), (2, 'north_sales_flow'), (2, 'south_sales_flow'),
           (3, 'north_sales_flow'), (3, 'south_sales_flow')
)
SELECT runs.run_no, runs.flow_name,
       count(appended.run_no) AS appended_rows,
       coalesce(sum(revenue), 0)::DOUBLE AS appended_revenue,
       (SELECT count(*) FROM appended so_far WHERE so_far.run_no <= runs.run_no) AS table_rows
FROM runs LEFT JOIN appended ON runs.run_no = appended.run_no AND runs.flow_name = appended.flow_name
GROUP BY runs.run_no, runs.flow_name
