-- The running total of each day before and after each load that touches it.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
),
added AS (
    SELECT load_no, date, count(*) AS new_rows, sum(revenue) * 1.05 AS revenue FROM dated GROUP BY load_no, date
)
SELECT load_no, date, new_rows,
       (sum(revenue) OVER (day_by_load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::DOUBLE AS previous_revenue,
       (sum(revenue) OVER day_by_load)::DOUBLE AS total_revenue,
       row_number() OVER day_by_load > 1 AS restated
FROM added
WINDOW day_by_load AS (PARTITION BY date ORDER BY load_no)
